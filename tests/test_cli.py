import pytest

from rollbook import cli
from rollbook.cli import main
from rollbook.sources import FrameSource


@pytest.fixture
def run(spark, store, capsys):
    def run_command(*args: str) -> str:
        main(["--store", store.folder.location, *args], spark)
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_init_to_query(run, store, small_extract, tmp_path):
    source_args = ("--source", small_extract)
    run("init", "--preload", f"{small_extract}/replication_registry.parquet")
    run("register", "school", "--cadence", "Half")
    assert "|SCHOOL " in run("refresh", "half", *source_args)
    run("nightly", *source_args, "--as-of", "2021-06-01")
    query = "SELECT count_if(Isidore = 1) > 0 FROM student_enriched WHERE EnrStatus = 'ACTIVE'"
    assert "true" in run("sql", query)

    run("report", "school_headcounts", "--as-of", "2021-06-01")
    assert (
        store.read("school_headcounts").where("level = 'district'").first().n_isidore
        > 0
    )
    assert "/school=SKL" in run("rosters", str(tmp_path / "rosters"))

    run("enrich", "--school-pattern", "no such school")
    assert "false" in run("sql", query)
    assert "STUDENT_ENRICHED\tversion 2" in run("tables")
    assert run("unused").split() == store.unused_folders() != []


def test_columns_can_be_renamed_after_loading_without_dictionary(
    run, store, small_extract
):
    source_args = ("--source", small_extract)
    run(
        "load",
        "places",
        "--group",
        "places",
        "school,",
        "--no-dictionary",
        *source_args,
    )
    run("collate", "school")
    run("rename", "school", *source_args)
    assert {"school_code", "skl_fielda_001"} <= set(store.read("school").columns)


def test_errors_print_message_and_exit_nonzero(run, capsys):
    run("init")
    with pytest.raises(SystemExit) as exc_info:
        run("init")
    assert exc_info.value.code == 1
    assert "already a store" in capsys.readouterr().err


def test_refresh_preserves_student_schema_and_reruns_enrichment(
    run, store, small_extract
):
    args = ("--source", small_extract, "--as-of", "2021-06-01")
    run("init")
    run("register", "student", "--cadence", "hourly")
    run("nightly", *args)
    run("refresh", *args)
    for table in ("student", "student_enriched"):
        assert (store.snapshot(table).version, len(store.read(table).columns)) == (
            2,
            191,
        )
    assert (
        store.read("student_enriched")
        .where("Isidore = 1 AND timestamp IS NOT NULL")
        .count()
    )


def test_sql_into_writes_full_result_to_table(run, store):
    run("sql", "SELECT * FROM range(2500)", "--into", "numbers")
    assert store.read("numbers").count() == 2500


def test_jdbc_slice_columns_are_passed_to_source(run, monkeypatch):
    options = {}
    monkeypatch.setattr(
        cli, "open_source", lambda *_, **kwargs: options.update(kwargs) or FrameSource()
    )
    run(
        "load",
        "t",
        "--source",
        "jdbc:none",
        "--no-dictionary",
        "--jdbc-slice-column",
        "t",
        "id",
    )
    assert options["slice_columns"] == {"t": "id"}
