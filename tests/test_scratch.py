from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count, expr

from rollbook.files import Folder
from rollbook.scratch import (
    _get_scratch_root,
    frees_scratch,
    materialize,
    materialize_with_metrics,
    create_scratch_dir,
)
from tests.helpers import rows


def make_fake_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_root_uses_shared_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert _get_scratch_root(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        _get_scratch_root(make_fake_session(master, {}))


def test_scratch_root_needs_no_config_in_local_mode():
    assert _get_scratch_root(make_fake_session("local[2]", {})).startswith("file://")


def test_scratch_dirs_are_unique(spark):
    assert create_scratch_dir(spark, "test") != create_scratch_dir(spark, "test")


def test_materialize_freezes_nondeterministic_values_and_returns_metrics(spark):
    uuid_df = spark.range(20).select(
        expr("reflect('java.util.UUID', 'randomUUID')").alias("id")
    )
    materialized, metrics = materialize_with_metrics(uuid_df, "test", n=count("*"))
    assert metrics == {"n": 20}
    assert rows(materialized) == rows(materialized.select("id"))


def test_frees_scratch_deletes_intermediates_but_keeps_input_and_result(spark):
    intermediates = []

    @frees_scratch
    def double_ids(df):
        intermediates.append(materialize(df.select((col("id") * 2).alias("id"))))
        return intermediates[0]

    input_df = materialize(spark.range(3))
    assert rows(double_ids(input_df)) == rows(spark.range(0, 6, 2))
    assert input_df.count() == 3
    assert not any(
        Folder(spark, file).exists() for file in intermediates[0].inputFiles()
    )
