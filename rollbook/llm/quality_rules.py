"""Flag short, repetitive and boilerplate documents using only built-in Spark functions.

Boilerplate such as menus, footers and notices appears in many documents from the same host. It is
detected by counting line hashes, so the text is shuffled only if the cleaned text is selected.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from rollbook.functions.names import as_column
from rollbook.llm.columns import (
    WORD_PATTERN,
    join_results,
    document_key,
    let,
    plain_text,
    get_unused_column_name,
    remove_lines,
)
from rollbook.operators.joins import lookup_join
from rollbook.scratch import frees_scratch, materialize

# Characters that are common in markup and spam, and rare in prose.
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_TRIGRAM_FIELDS = ("first", "second", "third")


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level quality thresholds.

    A line is boilerplate if it appears in more than `max_host_share` of its host's documents. Two
    absolute bounds handle small and large hosts: a line in at most `tolerated_documents` documents
    is never boilerplate, and one in more than `max_documents` always is.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_removed_percent: int = 50
    max_host_share: float = 0.01
    tolerated_documents: int = 3
    max_documents: int = 1_000


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: Column | str = "source"
) -> DataFrame:
    """Compute text metrics, remove per-host boilerplate, and flag which documents to keep.

    Adds the `add_text_metrics` columns, computed on the original text, and:

    - `base_failed`: the document has too few words or too many repeated words;
    - `removed_lines`: sorted, zero-based indices of its boilerplate lines;
    - `n_removed_chars`: the number of non-whitespace characters in those lines;
    - `depleted`: `n_removed_chars` exceeds `max_removed_percent` of `word_chars`;
    - `kept`: neither `base_failed` nor `depleted`;
    - `clean_text`: the text without the removed lines.

    Line comparison ignores case, whitespace and numeric values. A line counts once per document,
    and duplicate rows count once. A value exactly at a threshold passes. Null is treated as a
    separate host. Texts with no words fail and are excluded from their host's document count.
    """
    boilerplate = _find_boilerplate(docs, rules, as_column(host))
    annotated = join_results(add_text_metrics(docs), document_key(), boilerplate)

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    removed_lines = coalesce("removed_lines", array().cast("array<int>"))
    n_removed_chars = coalesce("n_removed_chars", lit(0))
    over_removal_limit = 100 * n_removed_chars > rules.max_removed_percent * col(
        "word_chars"
    )
    return annotated.withColumns(
        {
            "removed_lines": removed_lines,
            "n_removed_chars": n_removed_chars,
            "base_failed": base_failed,
            "depleted": over_removal_limit,
            "kept": ~base_failed & ~over_removal_limit,
            "clean_text": remove_lines(plain_text(), removed_lines),
        }
    )


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add text metrics computed independently for each document.

    - `n_words`: the number of words;
    - `word_chars`: the number of code points in those words;
    - `n_symbols`: the number of characters typical of markup and spam;
    - `n_dup_lines`: the number of lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: the number of words covered by a trigram that occurs more than once.
    """
    # Spark does not generate code inside lambdas, so split and sort in separate projections.
    text = plain_text()
    words_col = get_unused_column_name(docs)
    with_words = docs.withColumn(
        words_col, regexp_extract_all(text, lit(WORD_PATTERN), 0)
    )
    trigrams_col = get_unused_column_name(with_words)
    with_trigrams = with_words.withColumn(
        trigrams_col, _sorted_trigrams(col(words_col))
    )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words_col),
        "word_chars": length(concat_ws("", words_col)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_words_in_repeated_trigrams(col(trigrams_col)),
    }
    columns = {name: count.cast("long") for name, count in counts.items()}
    return with_trigrams.withColumns(columns).drop(words_col, trigrams_col)


def _sorted_trigrams(words: Column) -> Column:
    """Return the sorted trigrams with their `start` indices. Trailing trigrams are null-padded."""
    shifted = (
        F.slice(words, n, size(words)).alias(name)
        for n, name in enumerate(_TRIGRAM_FIELDS, 1)
    )
    return sort_array(
        arrays_zip(*shifted, sequence(lit(0), size(words)).alias("start"))
    )


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def equals_next(index: Column) -> Column:
        current = trigrams[index]
        following = get(trigrams, index + 1)
        return reduce(
            operator.and_,
            (current[name] == following[name] for name in reversed(_TRIGRAM_FIELDS)),
        )

    def get_word_positions(index: Column) -> Column:
        starts = trigrams[index]["start"], trigrams[index + 1]["start"]
        return array(
            *(
                start + offset
                for start in starts
                for offset in range(len(_TRIGRAM_FIELDS))
            )
        )

    repeat_indices = F.filter(sequence(lit(0), size(trigrams) - 1), equals_next)
    return size(array_distinct(flatten(transform(repeat_indices, get_word_positions))))


@frees_scratch
def _find_boilerplate(docs: DataFrame, rules: QualityRules, host: Column) -> DataFrame:
    """Return `removed_lines` and `n_removed_chars` for each document that contains boilerplate."""
    lines = materialize(_hash_lines(docs, host), "lines")
    n_documents = count_distinct("key")
    limit = least(n_documents * rules.max_host_share, lit(rules.max_documents))
    host_limits = lines.groupBy("host").agg(limit.alias("limit"))
    doc_frequencies = lines.groupBy("host", "hash").agg(
        n_documents.alias("n_documents")
    )
    candidates = doc_frequencies.where(col("n_documents") > rules.tolerated_documents)
    boilerplate = lookup_join(candidates, host_limits, ["host"], "inner").where(
        "n_documents > limit"
    )

    # Deduplicate: a document listed under several hosts may have the same line flagged for each.
    removed = sort_array(collect_set(struct("number", "n_chars")))
    n_chars = aggregate("removed.n_chars", lit(0).cast("long"), lambda acc, n: acc + n)
    return (
        lookup_join(lines, boilerplate, ["host", "hash"], "left_semi")
        .groupBy("key")
        .agg(removed.alias("removed"))
        .select(
            "key",
            col("removed.number").alias("removed_lines"),
            n_chars.alias("n_removed_chars"),
        )
    )


def _hash_lines(docs: DataFrame, host: Column) -> DataFrame:
    lines = docs.select(
        document_key().alias("key"),
        struct(host.cast("string").alias("name")).alias("host"),
        split(regexp_replace(plain_text(), r"[\x20\x09\x0B-\x0D]+", ""), "\n").alias(
            "lines"
        ),
    ).select("key", "host", posexplode_outer("lines").alias("number", "line"))
    normalised = regexp_replace(lower("line"), "[0-9]+", "0")
    return lines.where(col("line") != "").select(
        "key",
        "host",
        "number",
        xxhash64(normalised).alias("hash"),
        length("line").alias("n_chars"),
    )
