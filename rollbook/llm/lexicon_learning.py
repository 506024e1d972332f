"""Learn a toxicity lexicon from labelled documents."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count_if,
    dense_rank,
    desc,
    exp,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from rollbook.llm.broadcasting import create_broadcast_udf
from rollbook.llm.columns import valid_utf8_text
from rollbook.llm.toxicity import (
    COMMON_EXCEPTIONS,
    PADDING_WORDS,
    STEM_WILDCARD,
    Lexicon,
    normalize_words,
)
from rollbook.scratch import frees_scratch, materialize, materialize_with_metrics

# Model assumptions: a toxic word makes its document toxic with probability 0.9, and about one word
# in a thousand is toxic.
_TOXIC_WORD_EFFECT = 0.9
_PRIOR_LOG_ODDS = math.log(1 / 1000)
_MIN_LOG_ODDS = -1.0

# A stem must have one of these lengths and prefix at least three distinct words in toxic examples.
_STEM_LENGTHS = range(5, 13)
_MIN_FORMS = 3

# Each toxic example votes for its top two words by log-odds, plus one more per hundred words.
_MIN_VOTES = 2
_TOXIC_WORDS_PER_VOTE = 100

# A text scores 0.5 when its density is this fraction of the median density of the toxic examples.
_MIDPOINT_SHARE = 0.4


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Iterable[str] = COMMON_EXCEPTIONS,
    max_examples: int = 100_000,
    max_terms: int = 100_000,
) -> Lexicon:
    """Learn the words and stems that predict a `toxic` label of 1 rather than 0.

    Trains on at most `max_examples` labelled ids, sampled by hash. A term's weight is the
    probability that the term is toxic, times the fraction of its documents that are toxic. A stem
    aggregates the counts of the words it prefixes and replaces them where its log-odds are higher,
    so it also matches unseen inflections. Words that match a stem but occur mostly in clean examples
    are added to `exceptions`. A heavily duplicated toxic text makes all its rare words look toxic,
    so a term is kept only if it ranks near the top in at least one example. The lexicon is limited
    to the top `max_terms` terms and the same number of learned exceptions.

    Null ids, null labels and labels without a document are ignored. Duplicate texts count once and
    are toxic if any of their labels is. The lexicon is empty unless both classes are present.
    """
    terms = _learn_term_weights(docs, labels, max_examples, max_terms).collect()
    if not terms:
        return Lexicon({}, exceptions)
    weights = {row["term"]: row["weight"] for row in terms if row["weight"]}
    learned_exceptions = sorted(row["term"] for row in terms if not row["weight"])
    return Lexicon(
        weights,
        [*exceptions, *learned_exceptions],
        _MIDPOINT_SHARE * terms[0]["median_density"],
    )


@frees_scratch
def _learn_term_weights(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_terms: int
) -> DataFrame:
    """Return each learned `term` with its `weight`. Exceptions have weight 0."""
    examples = materialize(_sample_examples(docs, labels, max_examples), "examples")
    word_counts, totals = _count_words_by_label(examples)
    candidates = (
        _select_candidate_terms(word_counts, totals)
        .orderBy(desc("log_odds"), "term")
        .limit(max_terms)
    )
    best_term = F.max(struct("log_odds", "term", "weight")).alias("likeliest")
    matches = (
        examples.where("toxic")
        .select(
            xxhash64("folded").alias("example"), split("folded", " ").alias("words")
        )
        .select("example", size("words").alias("n_words"), posexplode("words"))
        .withColumnRenamed("col", "word")
        .withColumn("term", explode(_word_and_stems(col("word"))))
        .join(broadcast(candidates), "term")
        .groupBy("example", "n_words", "pos", "word")
        .agg(best_term)
        .select("example", "n_words", "word", "likeliest.*")
    )
    rank_window = Window.partitionBy("example").orderBy(desc("log_odds"), "word")
    has_vote = (
        dense_rank().over(rank_window)
        <= _MIN_VOTES + col("n_words") / _TOXIC_WORDS_PER_VOTE
    )
    matches = materialize(matches.withColumn("has_vote", has_vote), "matches")
    terms = matches.where("has_vote").select("term", "weight").distinct()
    densities = (
        matches.join(broadcast(terms), "term", "left_semi")
        .groupBy("example")
        .agg(F.sum(col("weight") / (col("n_words") + PADDING_WORDS)).alias("density"))
    )
    # Round to remove floating-point differences caused by summation order.
    median = densities.agg(F.round(F.median("density"), 12)).first()[0]
    entries = terms.unionByName(_find_stem_exceptions(word_counts, terms, max_terms))
    return entries.withColumn("median_density", lit(median).cast("double"))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents and return distinct normalised texts (`folded`) with `toxic`."""
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    normalize_udf = create_broadcast_udf(
        docs.sparkSession, lambda text: " ".join(normalize_words(text)), "string"
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(normalize_udf(valid_utf8_text()).alias("folded"), "toxic")
        .groupBy("folded")
        .agg(F.max("toxic").alias("toxic"))
    )


def _word_and_stems(word: Column) -> Column:
    """Return an array of the word and its prefix stems."""
    stems = (
        concat(substring(word, 1, length), lit(STEM_WILDCARD))
        for length in _STEM_LENGTHS
    )
    n_stems = greatest(F.length(word) - _STEM_LENGTHS.start + 1, lit(0))
    return F.slice(array(word, *stems), 1, 1 + n_stems)


def _count_words_by_label(examples: DataFrame) -> tuple[DataFrame, dict]:
    """Return each word's document frequency in toxic and clean examples, and the sums per label."""
    words = examples.select("toxic", explode(array_distinct(split("folded", " "))))
    return materialize_with_metrics(
        words.groupBy(col("col").alias("word")).agg(
            count_if("toxic").alias("n_toxic"), count_if(~col("toxic")).alias("n_clean")
        ),
        "words",
        toxic=F.sum("n_toxic"),
        clean=F.sum("n_clean"),
    )


def _select_candidate_terms(word_counts: DataFrame, totals: dict) -> DataFrame:
    """Select terms with enough support whose log-odds of being toxic exceed `_MIN_LOG_ODDS`."""
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    log_odds = lit(-math.inf)
    if totals["toxic"] and totals["clean"]:
        base_rate = totals["toxic"] / (totals["toxic"] + totals["clean"])
        precision = base_rate + (1 - base_rate) * _TOXIC_WORD_EFFECT
        log_odds = (
            _PRIOR_LOG_ODDS
            + n_toxic * math.log(precision / base_rate)
            + n_clean * math.log((1 - precision) / (1 - base_rate))
        )
    weight = n_toxic / (n_toxic + n_clean) / (1 + exp(-log_odds))
    term_counts = (
        word_counts.withColumn("term", explode(_word_and_stems(col("word"))))
        .groupBy("term")
        .agg(
            count_if(n_toxic > 0).alias("n_forms"),
            F.sum(n_toxic).alias("n_toxic"),
            F.sum(n_clean).alias("n_clean"),
        )
    )
    is_stem = col("term").endswith(STEM_WILDCARD)
    has_min_support = when(is_stem, col("n_forms") >= _MIN_FORMS).otherwise(n_toxic > 1)
    return term_counts.where((log_odds > _MIN_LOG_ODDS) & has_min_support).select(
        "term", log_odds.alias("log_odds"), weight.alias("weight")
    )


def _find_stem_exceptions(
    word_counts: DataFrame, terms: DataFrame, max_terms: int
) -> DataFrame:
    """Return words that match only via a stem and occur mostly in clean examples, with weight 0."""
    return (
        word_counts.where("n_clean > n_toxic")
        .join(broadcast(terms.select(col("term").alias("word"))), "word", "left_anti")
        .withColumn("term", explode(_word_and_stems(col("word"))))
        .join(broadcast(terms), "term", "left_semi")
        .select("word", "n_clean")
        .distinct()
        .orderBy(desc("n_clean"), "word")
        .limit(max_terms)
        .select(col("word").alias("term"), lit(0.0).alias("weight"))
    )
