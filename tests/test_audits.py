from rollbook.models.match_accuracy import compare_with_reviews
from rollbook.quality.drift import find_untracked_changes
from tests.helpers import multiset, rows


def test_only_deletes_and_updates_with_unchanged_timestamp_are_untracked(frame):
    schema = "oid string, code string collate UTF8_LCASE, note string, stamp int"
    replica = frame(
        schema,
        ("same", "a", "x", 1),
        *[("deleted", "a", "x", 1)] * 2,
        ("stamped", "a", "x", 1),
        ("case", "a", "x", 1),
        ("moved", "a", None, None),
        ("emptied", "a", None, 1),
    )
    source = frame(
        schema,
        *[("same", "a", "x", 1)] * 2,
        ("stamped", "b", "x", 2),
        ("case", "A", "x", 1),
        ("moved", None, "a", None),
        ("emptied", "a", "", 1),
        ("new", "a", "x", None),
    )
    assert rows(find_untracked_changes(source, replica, "oid", "stamp")) == multiset(
        ("deleted", "removed", None),
        ("case", "changed", "code"),
        ("moved", "changed", "code,note"),
        ("emptied", "changed", "note"),
    )


def test_uses_latest_non_null_review_decision_per_pair(frame):
    candidate_pairs = frame(
        "psn_oid_a string, psn_oid_b string, probability double",
        ("a", "b", 1.0),
        ("a", "c", 0.9),
        ("d", "e", 0.25),
    )
    reviews = frame(
        "rvw_id long, rvw_psn_oid string, rvw_other_oid string, rvw_same_ind boolean",
        (1, "a", "b", False),
        *[(2, "b", "a", True)] * 2,
        (3, "a", "b", None),
        (4, "e", "d", False),
        (5, "x", "y", True),
        (6, "x", None, True),
    )
    assert rows(compare_with_reviews(candidate_pairs, reviews)) == multiset(
        (0.9, 1, 0, 1), (0.2, 0, 1, 0), (None, 1, 0, 0)
    )
