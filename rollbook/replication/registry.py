"""The registry of replicated tables and their refresh cadences."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    nullif,
    raise_error,
    when,
)

from rollbook.frames import create_local_dataframe
from rollbook.functions.names import canonical_name_column
from rollbook.operators.lists import aggregate_sorted_list
from rollbook.store import Store

REGISTRY_TABLE = "replication_registry"
REGISTRY_SCHEMA = (
    "id bigint, table_name string, half boolean, hourly boolean, daily boolean"
)
CADENCES = ("half", "hourly", "daily")
DEFAULT_CADENCE = "Hourly"


class StoreExistsError(FileExistsError):
    """Raised when initializing a store at a location that already contains one."""


def init_store(
    spark: SparkSession,
    location: str,
    seed_df: DataFrame | None = None,
    overwrite: bool = False,
) -> Store:
    """Initialize a store containing only the registry, optionally populated from `seed_df`.

    Raises `StoreExistsError` if a store exists, unless `overwrite` is set. In that case, existing
    tables are dropped only after the new registry has been published.
    """
    store = Store(spark, location)
    existing_tables = store.table_names()
    if existing_tables and not overwrite:
        raise StoreExistsError(f"There is already a store at {store.folder.location}.")
    empty_df = create_local_dataframe(spark, [], REGISTRY_SCHEMA)
    df = (
        empty_df
        if seed_df is None
        else seed_df.select(empty_df.columns).to(empty_df.schema)
    )
    required_id = coalesce("id", raise_error("Every registry row needs an id."))
    registry = store.publish(
        store.stage(REGISTRY_TABLE, df.withColumn("id", required_id))
    )
    for table in existing_tables:
        if table != registry.table:
            store.drop(table)
    return store


def register_table(store: Store, table: str, cadences: Iterable[str] = ()) -> None:
    """Add a table to the registry with the next sequential id."""
    enabled_cadences = {get_cadence_column(cadence) for cadence in cadences}
    max_id = store.read(REGISTRY_TABLE).agg(F.max("id")).first()[0] or 0
    row = (max_id + 1, table, *(cadence in enabled_cadences for cadence in CADENCES))
    store.write_table(
        REGISTRY_TABLE,
        create_local_dataframe(store.spark, [row], REGISTRY_SCHEMA),
        "append",
    )


def get_cadence_column(cadence: str) -> str:
    """Return the registry's flag column for a cadence name (case-insensitive)."""
    column = cadence.rstrip(" ").lower()
    if column not in CADENCES:
        raise ValueError(
            f"Unknown cadence {cadence!r}; use one of {', '.join(CADENCES)}."
        )
    return column


def list_registered_tables(
    registry_df: DataFrame, cadence: str | None = None
) -> list[str]:
    """Return the sorted, distinct canonical table names, optionally filtered by cadence."""
    filtered_df = (
        registry_df
        if cadence is None
        else registry_df.where(col(get_cadence_column(cadence)))
    )
    names_df = filtered_df.select(
        canonical_name_column("table_name").alias("name")
    ).where(col("name") != "")
    return sorted({row.name for row in names_df.collect()})


def build_table_lists(registry_df: DataFrame) -> DataFrame:
    """Return each cadence's `table_list` in the loader's format, with `n_listed` and `n_tables`.

    The list is not deduplicated, so a name registered twice is listed twice. `n_tables` counts the
    distinct tables that a refresh would try to load.
    """
    enabled_cadences = array_compact(
        array(*(when(col(name), name) for name in CADENCES))
    )
    schedule_df = registry_df.select(
        explode(enabled_cadences).alias("cadence"), "table_name"
    )
    counts_df = schedule_df.groupBy("cadence").agg(
        count_distinct(nullif(canonical_name_column("table_name"), lit(""))).alias(
            "n_tables"
        )
    )
    return (
        create_local_dataframe(
            registry_df.sparkSession, [(name,) for name in CADENCES], "cadence string"
        )
        .join(
            aggregate_sorted_list(schedule_df, "table_name", by=["cadence"]),
            "cadence",
            "left",
        )
        .join(counts_df, "cadence", "left")
        .withColumnsRenamed({"items": "table_list", "n_items": "n_listed"})
        .fillna({"table_list": "", "n_listed": 0, "n_tables": 0})
    )
