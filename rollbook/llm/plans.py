"""Preconfigured pipelines that run each operator on a folder of corpus tables.

The folder contains the Parquet tables `documents`, `labels`, `pages` and `embeddings`. Plans that
can be expressed in SQL are followed by the equivalent DuckDB query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    length,
    size,
)

from rollbook.llm.columns import plain_text
from rollbook.llm.embedding_dedup import ProjectionSearch, group_similar_vectors
from rollbook.llm.jaccard_join import JaccardJoin, group_similar_texts
from rollbook.llm.lexicon_learning import learn_lexicon
from rollbook.llm.license_scan import scan_licenses
from rollbook.llm.line_dedup import remove_repeated_runs
from rollbook.llm.mixing import mix_sources
from rollbook.llm.packing import tokenize_into_pieces, pack_pieces
from rollbook.llm.quality_rules import apply_quality_rules
from rollbook.llm.token_counts import count_tokens
from rollbook.llm.toxicity import Lexicon, score_toxicity
from rollbook.llm.url_filter import classify_urls
from rollbook.llm.vocabularies import load_vocabulary
from rollbook.operators.ordering import number_rows

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096

PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL. Pages that match no rule are allowed."""
    classified = classify_urls(
        read_table(spark, folder, "pages"), ALLOWED_URLS, BLOCKED_URLS
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('com', '/fr/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings into connected components, linking pairs with cosine similarity >= 0.9."""
    vectors = read_table(spark, folder, "embeddings")
    grouped = group_similar_vectors(vectors, ProjectionSearch(threshold=0.9))
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context limit."""
    docs = read_table(spark, folder, "documents")
    with_counts = count_tokens(docs, load_vocabulary(COUNTING_VOCABULARY))
    over_limit = (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit")
    return with_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document in a corpus-sized mix."""
    mixed = mix_by_rotating_weights(read_table(spark, folder, "documents"))
    copies = size("positions").alias("copies")
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", copies
    )


def mix_by_rotating_weights(docs: DataFrame) -> DataFrame:
    """Mix sources for up to 3 epochs, cycling through weights 1, 2, 3 in source name order."""
    sources = docs.select(col("source").cast("string")).distinct()
    numbered = number_rows(sources, [col("source").asc_nulls_last()], name="number")
    weights = numbered.select("source", ((col("number") - 1) % 3 + 1).alias("weight"))
    return mix_sources(docs, weights, max_epochs=3)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the runs of lines that appear earlier in the corpus."""
    docs = read_table(spark, folder, "documents").withColumn(
        "before", length(plain_text())
    )
    return remove_repeated_runs(docs).select(
        "doc_id",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        (col("before") - length(plain_text())).cast("long").alias("n_removed_chars"),
        "text",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute text metrics and apply the quality rules, using `source` as the host."""
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_chars",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity >= 0.9 on three-word shingles."""
    docs = read_table(spark, folder, "documents")
    grouped = group_similar_texts(docs, JaccardJoin(n_words=3, threshold=0.9))
    return grouped.select("doc_id", "n_shingles", "component_id", "n_links")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_manifest(read_table(spark, folder, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenise and pack `docs`, replacing each piece's token ids with a checksum."""
    vocabulary = load_vocabulary(PACKING_VOCABULARY)
    pieces = tokenize_into_pieces(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions of licence family mentions and all detected licences per document."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        array_join(array_sort(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a lexicon learned from the training split."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), trained_lexicon(spark, folder)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def trained_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Train a lexicon on the labelled documents, holding out a quarter of them for testing."""
    labels = read_table(spark, folder, "labels").where(~_is_held_out())
    return learn_lexicon(read_table(spark, folder, "documents"), labels)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
