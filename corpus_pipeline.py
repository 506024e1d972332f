"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus table directory. Every
stage except the last preserves its input columns, regardless of their names. Null text is treated
as empty, null ids sort last, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from rollbook.llm import plans
from rollbook.llm.columns import WORD_PATTERN
from rollbook.llm.jaccard_join import JaccardJoin, drop_similar_texts
from rollbook.llm.line_dedup import remove_repeated_runs
from rollbook.llm.mixing import expand_mix
from rollbook.llm.toxicity import score_toxicity
from rollbook.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic rows using a lexicon trained on the labels in `sf_dir`."""
    scored_df = score_toxicity(
        _wrap_rows_in_struct(docs, "text"), plans.trained_lexicon(spark, sf_dir)
    )
    return scored_df.where(col("score") < plans.TOXICITY_THRESHOLD).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    `n_chars` is recomputed for modified text. Documents that were already empty are retained.
    """
    is_modified = size("removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_modified, length("text")).otherwise(row["n_chars"])
        )
    # Clear the text in the row struct to avoid shuffling it twice.
    row_without_text = col("row").withField("text", lit(""))
    deduplicated_df = remove_repeated_runs(
        _wrap_rows_in_struct(docs, "doc_id", "text").withColumn("row", row_without_text)
    )
    retained_df = deduplicated_df.where(~is_modified | col("text").rlike(WORD_PATTERN))
    return retained_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near-duplicate documents."""
    return drop_similar_texts(docs, JaccardJoin(n_words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source mixing weights, emitting each row zero to three times."""
    mixed_df = plans.mix_by_rotating_weights(
        _wrap_rows_in_struct(docs, "doc_id", "text", "source")
    )
    return expand_mix(mixed_df).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including duplicate rows, to a training sequence."""
    return plans.packing_manifest(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("mix_sources", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows_in_struct(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select `input_columns` plus the full row as a `row` struct that results cannot overwrite."""
    return docs.select(*input_columns, struct("*").alias("row"))
