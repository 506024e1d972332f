"""Skew detection: identify hot groups that are too large for a single task."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct

from rollbook.functions.names import as_column
from rollbook.operators.spread import Parallelism

HOT_GROUP = "_hot_group"

MIN_ROWS_SETTING = "spark.rollbook.hotGroup.minRows"
DEFAULT_MIN_ROWS = 10_000

# Expected number of sampled rows for the smallest hot group. Determines the sampling fraction.
_SAMPLED_PER_HOT_GROUP = 100


class HotGroupSplit(NamedTuple):
    """A table's rows split into ordinary and hot groups. A part is None if it has no groups."""

    ordinary: DataFrame | None
    hot: DataFrame | None


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], parallelism: Parallelism | None = None
) -> HotGroupSplit:
    """Split out the groups that would fill at least half a task at the given `parallelism`.

    Hot rows get a group ID in the `HOT_GROUP` column. With no keys, the whole table is one hot
    group. Group sizes are estimated from a sample, which affects only routing: all rows of a group
    always go to the same part.
    """
    if not keys:
        return HotGroupSplit(None, df.withColumn(HOT_GROUP, lit(0)))
    keyed = df.withColumn("_key", struct(*map(as_column, keys)))
    hot_keys = _find_hot_keys(keyed.select("_key"), parallelism or Parallelism.of(df))
    if hot_keys is None:
        return HotGroupSplit(df, None)
    return HotGroupSplit(
        keyed.join(broadcast(hot_keys), "_key", "left_anti").drop("_key"),
        keyed.join(broadcast(hot_keys), "_key").drop("_key"),
    )


def _find_hot_keys(keys: DataFrame, parallelism: Parallelism) -> DataFrame | None:
    """Return hot keys with group IDs, or None. The threshold limits them to about two per task."""
    spark = keys.sparkSession
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    threshold = max(min_rows, parallelism.n_rows / parallelism.n_tasks / 2, 1)
    if parallelism.n_rows < threshold:
        return None
    fraction = min(1.0, _SAMPLED_PER_HOT_GROUP / threshold)
    sample_counts = keys.sample(fraction=fraction, seed=0).groupBy("_key").count()
    # Collect the keys to the driver so that both parts of the split see the same set.
    hot_keys = (
        sample_counts.where(col("count") >= threshold * fraction)
        .select("_key")
        .toArrow()
    )
    if not hot_keys.num_rows:
        return None
    keys_with_ids = hot_keys.append_column(
        HOT_GROUP, pa.array(range(hot_keys.num_rows), pa.int32())
    )
    return spark.createDataFrame(
        keys_with_ids, keys.withColumn(HOT_GROUP, lit(0)).schema
    )
