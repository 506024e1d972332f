import random
from collections import Counter

from rollbook.llm import plans
from rollbook.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    add_text_metrics,
)
from tests.helpers import multiset, by_key, get_physical_plan, rows
from tests.llm.brute_force import read_column_by_id, generate_random_words, split_words

SCHEMA = "doc_id long, text string, source string"


def reference_text_stats(text: str) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_metrics_match_brute_force(frame):
    rng = random.Random(7)
    fragments = ["a ", "A ", "b ", "𝄞#", "\n", "\r\n", "\x0b", "\u00a0", "<|> "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    docs = frame("doc_id long, text string", *enumerate(texts))
    expected = [(n, *reference_text_stats(text)) for n, text in enumerate(texts)]
    assert rows(add_text_metrics(docs).drop("text")) == multiset(*expected)


def test_removes_host_boilerplate_and_rejects_mostly_boilerplate_documents(frame):
    docs = frame(
        SCHEMA,
        (1, "a long story of its very own\nPage 1 of 9", "shop"),
        (2, "page  22 of 30\nshort", "shop"),
        (3, "PAGE 3 OF 9\n\njust half", "shop"),
        (4, "elsewhere\nPage 1 of 9\nPage 2 of 9\nPage 3 of 9", "blog"),
        *[(5, "one document\nrepeated", "blog")] * 3,
        *[(n, f"hostless footer\n{'x' * n * 3}", None) for n in (6, 7, 8)],
    )
    result = apply_quality_rules(docs, QualityRules(min_words=2, tolerated_documents=2))
    assert rows(
        result.select("doc_id", "clean_text", "n_removed_chars", "kept")
    ) == multiset(
        (1, "a long story of its very own", 8, True),
        (2, "short", 10, False),
        (3, "\njust half", 8, True),
        (4, "elsewhere\nPage 1 of 9\nPage 2 of 9\nPage 3 of 9", 0, True),
        *[(5, "one document\nrepeated", 0, True)] * 3,
        *[(n, "x" * n * 3, 14, True) for n in (6, 7, 8)],
    )
    assert "Python" not in get_physical_plan(result)


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(frame, as_if_large):
    rng = random.Random(8)
    hosts = {"at share": (50, 5), "over share": (50, 6), "over ceiling": (200, 11)}
    docs = frame(
        SCHEMA,
        *(
            (
                n,
                " ".join(generate_random_words(rng, 9))
                + "\nfooter" * (n < n_with_footer),
                host,
            )
            for host, (n_docs, n_with_footer) in hosts.items()
            for n in range(n_docs)
        ),
    )
    result = apply_quality_rules(
        docs, QualityRules(max_host_share=0.1, max_documents=10)
    )
    modified_counts = result.where("n_removed_chars > 0").groupBy("source").count()
    assert rows(modified_counts) == multiset(("over share", 6), ("over ceiling", 11))


def test_quality_verdicts_matches_reference_metrics_and_keeps_valid_documents(
    spark, extract
):
    results_by_id = by_key(plans.quality_verdicts(spark, extract))
    for doc_id, text in read_column_by_id(extract, "documents", "text").items():
        row = results_by_id[doc_id]
        assert row[1:6] == reference_text_stats(text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    kept_flags = [row.kept for row in results_by_id.values() if not row.base_failed]
    assert sum(kept_flags) > 0.99 * len(kept_flags)
