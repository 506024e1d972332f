"""Mixing sources to target weights by weighted fair queueing, with built-in functions only.

Each source is a queue of its documents in shuffled order. A document's virtual finish time is the
size of its queue up to and including it, divided by the source's target. Serving all queues in the
order of these times keeps every stretch of the mix close to the target proportions.

All running sums come from range sorts, so neither a large source nor a long list of sources ever
meets in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from rollbook.functions.names import as_column
from rollbook.llm.columns import join_results, document_key, plain_text, word_count
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import OrderedGroups, running_sum
from rollbook.scratch import frees_scratch, materialize, materialize_with_metrics


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Decide how often, and where, each document appears in a mix of at most `budget` tokens.

    `weights` gives each `source` a `weight`; null is a source too. `size` is a document's number of
    tokens, by default its words, and the budget is by default the size of the corpus. Sources share
    the budget by weight, but none is asked for more than `max_epochs` times its size: the excess
    goes to the others, again by weight.

    Adds `size`, `source_size`, the source's `target`, the `positions` in the mix at which copies of
    the document start, and `taken`, the tokens of all these copies. Documents are never cut, so a
    source falls short of its target by less than one document, and others may use what it leaves.

    Documents of null, zero or negative size have size 0 and are never taken, nor are those of
    sources without a positive weight. Repeated rows each count towards their source, and are taken
    together at one position. Equal finish times are served in a fixed order of sources.
    """
    if max_epochs < 1 or (budget is not None and budget < 0):
        raise ValueError(
            "A mix needs at least one epoch, and a budget that is not negative."
        )
    if isinstance(weights, Mapping):
        weights = _build_weight_table(docs, weights)
    tokens = word_count(plain_text()) if size is None else as_column(size).cast("long")
    key = struct(_source().alias("source"), document_key().alias("document"))
    sized = docs.select(key.alias("key"), greatest(tokens, lit(0)).alias("size"))
    return join_results(
        docs, key, _build_schedule(sized, weights, budget, max_epochs, seed)
    )


def expand_mix(mixed: DataFrame) -> DataFrame:
    """One row per copy that `mix_sources` took, with its `position`. Sort by that to train."""
    return mixed.withColumn("position", explode("positions")).drop("positions")


def _source() -> Column:
    """The source in a struct, in which null joins like any other name."""
    return struct(col("source").cast("string").alias("name"))


def _build_weight_table(
    docs: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    names = lit(list(weights)).cast("array<string>")
    values = lit(list(map(float, weights.values()))).cast("array<double>")
    table = docs.sparkSession.range(1).select(inline(arrays_zip(names, values)))
    return table.toDF("source", "weight")


@frees_scratch
def _build_schedule(
    sized: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int, seed: int
) -> DataFrame:
    """The result columns for each document key. Its `load` is the size of all its rows."""
    documents, totals = materialize_with_metrics(
        sized.groupBy("key").agg(
            F.max("size").alias("size"), F.sum("size").alias("load")
        ),
        "sizes",
        corpus_size=coalesce(F.sum("load"), lit(0)),
    )
    budget = totals["corpus_size"] if budget is None else budget
    documents = documents.withColumn("source", col("key.source"))
    sources = documents.groupBy("source").agg(F.sum("load").alias("source_size"))
    documents = lookup_join(
        documents,
        _compute_source_targets(sources, weights, budget, max_epochs),
        ["source"],
    )

    queued = _compute_finish_times(documents.where("load > 0 AND target > 0"), seed)
    served = _add_running_sums(queued, ["finish", "source_start"], end="load")
    positions = (
        served.where(col("end") <= budget)
        .groupBy("key")
        .agg(sort_array(collect_list(col("end") - col("load"))).alias("positions"))
    )
    starts = coalesce("positions", array().cast("array<long>"))
    return documents.join(positions, "key", "left").select(
        "key",
        "size",
        "source_size",
        "target",
        starts.alias("positions"),
        (F.size(starts) * col("size")).alias("taken"),
    )


def _compute_source_targets(
    sources: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Add each source's `target`, and `source_start`: the size of the sources sorted before it.

    A target is the lesser of the source's cap and its weight times a common level. Sources reach
    their caps in the order of cap per weight. Supposing that just those before a given source are
    capped yields a level that is never too high, and is right for one of them. So the greatest of
    these levels is the true one.
    """
    positive = weights.where((col("weight") > 0) & (col("weight") < float("inf")))
    stated = positive.groupBy(_source().alias("source")).agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    weighted, totals = materialize_with_metrics(
        sources.join(stated, "source", "left"), "sources", weight=F.sum("weight")
    )
    size = col("source_size")
    weight = col("weight")
    order = [(size / weight).asc_nulls_last(), "source"]
    ordered = _add_running_sums(
        weighted, order, size_so_far="source_size", weight_so_far="weight"
    )
    start = col("size_so_far") - size
    open_weight = (
        greatest(lit(totals["weight"]) - col("weight_so_far"), lit(0.0)) + weight
    )
    level = (
        ordered.agg(F.max((budget - max_epochs * start) / open_weight)).first()[0]
        or 0.0
    )
    target = least(max_epochs * size, level * coalesce(weight, lit(0.0)))
    return materialize(
        ordered.select(
            "source", size, start.alias("source_start"), target.alias("target")
        ),
        "targets",
    )


def _compute_finish_times(documents: DataFrame, seed: int) -> DataFrame:
    """A row for each document and each pass over its source that the target calls for."""
    shuffled = ["source_start", xxhash64(lit(seed), "key"), "key"]
    queues = _add_running_sums(documents.drop("source", "size"), shuffled, end="load")
    n_epochs = ceil(col("target") / col("source_size"))
    sent = col("epoch") * col("source_size") + col("end") - col("source_start")
    return queues.withColumn("epoch", explode(sequence(lit(0), n_epochs - 1))).select(
        "key", "load", "source_start", (sent / col("target")).alias("finish")
    )


def _add_running_sums(
    rows: DataFrame, order: Sequence[Column | str], **sums: str
) -> DataFrame:
    values = {name: running_sum(column) for name, column in sums.items()}
    return OrderedGroups.of(rows, (), order).with_columns(**values).rows()
