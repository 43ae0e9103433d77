from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spokeworks import scratch
from spokeworks.operators.inserts import insert_all_or_nothing, insert_new_keys
from spokeworks.operators.intake import append_delivery, iter_pending_deliveries
from spokeworks.session import build_session, create_local_df
from spokeworks.sources.tables import (
    Table,
    TableExistsError,
    TableMissingError,
    TableSpec,
)
from tests.support import assert_rows

SPEC = TableSpec(("id", "name"), on_update={"name": "upper(name)"}, max_length=6)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a table")


@pytest.fixture
def named(spark):
    return lambda *rows: create_local_df(spark, rows, "id string, name string")


def test_key_defaults_to_first_column():
    assert SPEC.key == ("id",)
    with pytest.raises(ValueError):
        TableSpec(("id",), key=("other",))


def test_redefining_table_preserves_rows_and_spec(spark, path, named):
    assert Table(spark, path).define(SPEC).read().collect() == []
    Table(spark, path).append(named(("1", "a")))
    table = Table(spark, path).define(TableSpec(("other",)))
    assert table.spec == SPEC
    assert_rows(table.read(), [("1", "a")])


def test_creating_existing_table_fails_without_modifying_it(spark, path, named):
    with pytest.raises(TableMissingError):
        Table(spark, path).read()
    Table(spark, path).create(named(("1", "a")))
    with pytest.raises(TableExistsError):
        Table(spark, path).create(named(("2", "b")))
    assert_rows(Table(spark, path).read(), [("1", "a")])


def test_failed_write_is_not_committed(spark, path):
    Table(spark, path).create(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        Table(spark, path).replace(failing_df, "second")
    assert Table(spark, path).changes == []
    assert Table(spark, path).read().count() == 3


def test_reads_are_snapshot_isolated_and_stale_writes_are_rejected(spark, path):
    table = Table(spark, path).append(spark.range(2), "first")
    snapshot_df = table.read()
    stale_table = Table(spark, path)
    table.replace(table.read().select((F.col("id") + 10).alias("id")), "second")
    assert_rows(snapshot_df, [(0,), (1,)])
    assert_rows(table.as_of("first").read(), snapshot_df)
    with pytest.raises(FileExistsError):
        stale_table.append(spark.range(1))
    assert_rows(Table(spark, path).read(), [(10,), (11,)])


def test_added_columns_are_null_in_existing_rows(spark, path, named):
    table = (
        Table(spark, path)
        .create(named(("1", "a")))
        .add_columns({"n": "int", "day": "date"})
    )
    table.append(create_local_df(spark, [(7, "2")], "n int, id string"))
    assert_rows(
        Table(spark, path).read(), [("1", "a", None, None), ("2", None, 7, None)]
    )
    with pytest.raises(ValueError):
        table.add_columns({"fine": "int", "NAME": "string"})
    with pytest.raises(ValueError):
        table.append(spark.range(1).toDF("fine"))


def test_table_opens_at_latest_version(spark, path):
    table = Table(spark, path).define(SPEC)
    for version in range(2, 20):
        table.add_columns({f"c{version}": "int"})
        assert Table(spark, path).version == version


@pytest.mark.parametrize(
    "batch, bad_rows",
    [
        ([("2", "b"), ("1", "c")], 1),
        ([("2", "b"), ("2", "b"), ("3", "c")], 2),
        ([("2", None), (None, "b"), ("3", "seven!!"), ("4", "d")], 3),
    ],
)
def test_batch_with_any_invalid_row_is_rejected(spark, path, named, batch, bad_rows):
    table = Table(spark, path).create(named(("1", "a")), SPEC)
    assert insert_all_or_nothing(table, named(*batch)) == (len(batch), bad_rows)
    assert Table(spark, path).version == 1


def test_valid_batch_is_appended_by_column_name(spark, path, named):
    table = Table(spark, path).define(SPEC)
    assert not insert_all_or_nothing(table, named(("1", "a")).select("id")).accepted
    assert insert_all_or_nothing(
        table, named(("", "O'Neil"), ("2", "😀" * 6)).select("name", "id")
    ).accepted
    assert_rows(table.read(), [("", "O'Neil"), ("2", "😀" * 6)])


@pytest.mark.parametrize("small_batch", [0, 10])
def test_insert_new_keys_does_not_overwrite_existing_rows(
    spark, path, named, monkeypatch, small_batch
):
    monkeypatch.setattr("spokeworks.operators.keys.MAX_SIEVE_ROWS", small_batch)
    table = Table(spark, path).create(named(("1", "old")), SPEC)
    insert_new_keys(table, named(("1", "new"), ("2", "z"), ("2", "y")), order=["name"])
    assert_rows(table.read(), [("1", "old"), ("2", "y")])


@pytest.mark.parametrize("sieve_rows", [0, 1, 10, 100])
def test_delivery_deduplication_reads_only_matching_month_partitions(
    spark, tmp_path, monkeypatch, sieve_rows
):
    monkeypatch.setattr("spokeworks.operators.keys.MAX_SIEVE_ROWS", sieve_rows)

    def append_batch(name, *rows):
        append_delivery(
            log,
            create_local_df(spark, rows, "id int, day date"),
            ["id"],
            ["id"],
            F.col("day"),
            name,
        )

    log = Table(spark, str(tmp_path / "log"))
    january = date(2024, 1, 5)
    march = date(2024, 3, 5)
    append_batch("first", (1, january), (2, march), (3, None))
    # Corrupt the January partition so that any attempt to read it fails.
    for file in tmp_path.glob("log/data/*/*2024-01-01/*.parquet"):
        file.write_bytes(b"unreadable")
    append_batch("second", (2, march), (3, None), (4, march))
    append_batch("second", (5, march))
    pending = dict(
        iter_pending_deliveries(
            log, Table(spark, str(tmp_path / "result")).append(spark.range(0), "first")
        )
    )
    assert list(pending) == ["second"]
    assert_rows(pending["second"], [(4, march)])


def test_intermediate_results_are_written_to_configured_shared_folder(spark, tmp_path):
    original_folder = scratch.shared_folder(spark)
    try:
        build_session(overrides={scratch.SHARED_FOLDER_SETTING: str(tmp_path)})
        assert_rows(
            scratch.checkpoint(scratch.checkpoint(scratch.materialize(spark.range(2)))),
            [(0,), (1,)],
        )
    finally:
        build_session(overrides={scratch.SHARED_FOLDER_SETTING: original_folder})
    assert list(tmp_path.glob("spokeworks/interim-*/*.parquet"))
    first_checkpoint, second_checkpoint = tmp_path.glob("*/rdd-*")
    assert first_checkpoint.parent == second_checkpoint.parent


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spokeworks.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="executors share"):
        scratch.shared_folder(spark)


def test_folder_count_and_change_history_stay_bounded_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("spokeworks.sources.tables.FOLDERS_PER_MERGE", 3)
    monkeypatch.setattr("spokeworks.sources.tables.REMEMBERED_CHANGES", 4)
    log = Table(spark, f"{tmp_path}/log")
    target = Table(spark, f"{tmp_path}/table").create(spark.range(10, 20_000))
    base_files = set(target.read().inputFiles())
    for batch_id in range(7):
        append_delivery(
            log,
            spark.range(batch_id + 1),
            ["id"],
            ["id"],
            F.lit(date(2024, 1, 1)),
            f"batch {batch_id}",
        )
        for name, batch_df in iter_pending_deliveries(log, target):
            target.revise(
                batch_df, ["id"], name, removed=batch_df.selectExpr("id + 10 AS id")
            )
    assert_rows(target.read(), zip([*range(7), *range(17, 20_000)]))
    assert base_files < set(target.read().inputFiles())
    assert all(
        len(table.changes) == 4 and len(table._state["folders"]) <= 3
        for table in (log, target)
    )
    backfill_rows = [
        row
        for _, batch_df in iter_pending_deliveries(log, Table(spark, f"{tmp_path}/new"))
        for row in batch_df.collect()
    ]
    assert_rows(backfill_rows, zip(range(7)))
