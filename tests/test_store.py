from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from rollbook.sources import MissingTableError
from rollbook.store import ConcurrentWriteError, KeyedTable, Store, TableExistsError
from tests.helpers import multiset, get_physical_plan, rows


def with_write_failure(df):
    """Return `df` with a last column that raises an error when written."""
    last_field = df.schema[-1]
    return df.withColumn(
        last_field.name, raise_error("made-up failure").cast(last_field.dataType)
    )


def test_write_modes(store, frame):
    store.write_table("Pupils", frame("id int, name string", (1, "a")), "create")
    store.write_table("PUPILS ", frame("name string, id int", ("b", 2)), "append")
    assert rows(store.read("pupils")) == multiset((1, "a"), (2, "b"))

    with pytest.raises(TableExistsError):
        store.write_table("pupils", frame("id int"), "create")
    with pytest.raises(ValueError, match=r"\['id'\]"):
        store.write_table("pupils", frame("id string, name string"), "append")
    with pytest.raises(ValueError, match="Unknown write mode"):
        store.write_table("pupils", frame("id int"), "overwrite")

    store.write_table("pupils", frame("other date", (None,)))
    assert store.table_names() == ["PUPILS"]
    assert store.read("pupils").dtypes == [("other", "date")]


def test_self_overwrite_preserves_snapshot_isolation(store, spark):
    store.write_table("t", spark.range(2))
    original_df = store.read("t")
    for _ in range(5):
        store.write_table("t", store.read("t").select((col("id") + 1).alias("id")))
    assert rows(Store(spark, store.folder.location).read("t")) == multiset((5,), (6,))
    assert rows(original_df) == multiset((0,), (1,))


def test_uncommitted_writes_are_not_visible(store, spark):
    store.write_table("t", spark.range(1))
    store.stage("t", spark.range(5))
    store.stage("unpublished", spark.range(5))
    with pytest.raises(PySparkException):
        store.write_table("t", with_write_failure(spark.range(5)))
    assert store.table_names() == ["T"]
    assert rows(store.read("t")) == multiset((0,))


def test_append_to_stale_snapshot_is_rejected(store, spark):
    base_snapshot = store.write_table("t", spark.range(1))
    first, second = (
        store.stage_append(base_snapshot, spark.range(n, n + 1)) for n in (1, 2)
    )
    store.publish(first)
    with pytest.raises(ConcurrentWriteError):
        store.publish(second)
    assert rows(store.read("t")) == multiset((0,), (1,))


def test_exactly_one_concurrent_writer_commits(store, spark):
    store.write_table("t", spark.range(1))
    barrier = Barrier(2)

    def publish(snapshot):
        barrier.wait()
        return store.publish(snapshot)

    with ThreadPoolExecutor(2) as pool:
        for _ in range(60):
            base_snapshot = store.snapshot("t")
            futures = [
                pool.submit(publish, base_snapshot.with_notes({"by": n}))
                for n in (1, 2)
            ]
            [error] = filter(None, (future.exception() for future in futures))
            [committed] = (
                future.result() for future in futures if not future.exception()
            )
            assert (
                isinstance(error, ConcurrentWriteError)
                and store.snapshot("t") == committed
            )


def test_table_names_map_to_distinct_paths_under_store_root(store, spark, tmp_path):
    names = ["../up", "a/b", "a b", "a_b", "_hidden", "é*", "x" * 400, "x" * 401]
    for index, name in enumerate(names):
        store.write_table(name, spark.range(index, index + 1, numPartitions=1))
    assert [store.read(name).first().id for name in names] == list(range(len(names)))
    assert [path.name for path in tmp_path.iterdir()] == ["store"]


def test_dynamic_partition_overwrite_and_pruning(store, frame):
    schema = "part string, n int"
    df = frame(schema, ("01", 1), ("a/b", 2), (None, 3))
    base_snapshot = store.write_table("t", df, partition_by="part")
    store.publish(
        store.stage_partitions(base_snapshot, frame(schema, ("a/b", 4), ("02", 5)))
    )
    assert rows(store.read("t")) == multiset(
        ("01", 1), ("a/b", 4), (None, 3), ("02", 5)
    )
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(
        store.read("t").where("part = '01'")
    )
    assert [Path(folder).name for folder in store.unused_folders()] == ["part=a%2Fb"]


def test_drop_does_not_delete_data_files(store, spark, tmp_path):
    [folder] = store.write_table("t", spark.range(1)).folders
    assert store.unused_folders() == []
    store.drop("t")
    with pytest.raises(MissingTableError):
        store.read("t")
    assert store.unused_folders() == [store.folder.url(folder)]
    assert list((tmp_path / "store" / folder).glob("*.parquet"))


def test_tables_can_be_queried_by_name(store, spark):
    store.write_table("bus route", spark.range(3))
    store.create_views()
    assert spark.sql("SELECT * FROM `Bus Route`").count() == 3


@pytest.mark.parametrize(
    ("limits", "n_patches"),
    [
        ({"max_patch_share": 0}, 4),
        ({"max_patch_share": 100, "min_patch_bytes": 0}, 4),
        ({"max_patches": 3}, 1),
        ({"max_patch_share": 0, "min_patch_bytes": 0}, 0),
    ],
)
def test_compaction_preserves_keyed_table_contents(store, frame, limits, n_patches):
    schema = "value string, k string, version int"
    table = KeyedTable(store, "t", **limits)
    base_snapshot = table.create(
        frame(schema, ("base", "a", None), ("base", "b", 9)), "k", ["version"]
    )
    for row in [("new", "a", 2), ("stale", "a", 1), ("stale", "b", 8), (None, "A", 1)]:
        latest_snapshot = table.merge(frame(schema, row, row))
    assert rows(store.read("t")) == multiset(
        ("new", "a", 2), ("base", "b", 9), (None, "A", 1)
    )
    assert len(latest_snapshot.patches) == n_patches
    assert (latest_snapshot.folders == base_snapshot.folders) == (n_patches > 0)


def test_failed_merge_leaves_table_unchanged(store, frame):
    table = KeyedTable(store, "t")
    table.create(frame("k int, version int", (1, 1)), "k", ["version"])
    with pytest.raises(PySparkException):
        table.merge(with_write_failure(frame("k int, version int", (1, 2))))
    assert rows(store.read("t")) == multiset((1, 1))


def test_rejects_merge_into_unkeyed_table_and_append_to_keyed_table(store, spark):
    store.write_table("t", spark.range(1))
    with pytest.raises(ValueError, match="keyed"):
        KeyedTable(store, "t").merge(spark.range(1))
    KeyedTable(store, "t").create(spark.range(1), "id", ["id"])
    with pytest.raises(ValueError, match="merge"):
        store.write_table("t", spark.range(1), "append")
