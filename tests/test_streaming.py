"""Test streaming recovery: crash each job right after a table commit so that the restart replays that micro-batch."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import groupby
from os import utime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spokeworks.domain import read_riders
from spokeworks.sources.datasets import read_dataset
from spokeworks.sources.tables import Table
from spokeworks.streaming import rentals, riders, trips
from spokeworks.streaming.runner import table_stream, text_stream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows,
    make_trip_records,
    make_trip,
    select,
    write_files,
    write_parquet,
)


@pytest.fixture
def run_with_crash(spark, tmp_path, monkeypatch):
    def run(job, stream, result_table, crash_at):
        output_dir = str(tmp_path / "output")
        original_publish = Table._publish

        def publish_then_crash(table, *args, **kwargs):
            original_publish(table, *args, **kwargs)
            if f"{table.path}@{table.version}".endswith(f"/{crash_at}"):
                raise OSError("made-up crash")

        for offset_seconds, file in enumerate(sorted((tmp_path / "landing").iterdir())):
            utime(file, (1e9 + offset_seconds, 1e9 + offset_seconds))
        monkeypatch.setattr(Table, "_publish", publish_then_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job(stream, output_dir).awaitTermination()
        job(stream, output_dir).awaitTermination()
        return Table(spark, f"{output_dir}/{result_table}").read()

    return run


@pytest.fixture
def land(spark, tmp_path):
    def create_input_stream(source, *batches):
        for batch_id, rows in enumerate(batches):
            write_parquet(tmp_path / "landing" / f"{batch_id}.parquet", source, rows)
        return table_stream(spark, str(tmp_path / "landing"), source, files_per_batch=1)

    return create_input_stream


def split_into_three_batches(source, in_order):
    """Split an edge-case table into three batches, either sorted by ascending id or in random order."""
    rows = sorted(generate_edge_case_tables()[source], key=lambda row: row[0])
    rows = rows if in_order else random.Random(0).sample(rows, len(rows))
    batch_size = len(rows) // 3 + 1
    return rows[:batch_size], rows[batch_size : 2 * batch_size], rows[2 * batch_size :]


def test_load_trip_files_keeps_first_row_per_key(spark, tmp_path, run_with_crash):
    files = {
        "1.txt": "b;u;A;2024/1/1-0:0:0;first\nb;u;A;2024/1/1-0:0:0;again\r\nb;u;A;junk;first\n",
        "2.txt": "\nb;u;A;2024/2/1-0:0:0;first\n;;;;first",
        "3.txt": "b;u;A;junk;again\nb;u;A;2024/1/1-0:0:0;again\n\\N;;;;again\nb;u;A;2024/01/1-0:0:0;first",
    }
    stream = text_stream(
        spark, write_files(tmp_path / "landing", files), files_per_batch=1
    )
    result_df = run_with_crash(trips.load_trip_files, stream, "record", "record@2")
    assert_rows(
        result_df.select("file_name", "dest"),
        [(f"{n}.txt", "first") for n in (1, 1, 2, 2, 3)],
    )


@pytest.mark.parametrize("crash_at", ["trip_log@2", "repair@2"])
def test_repair_table(awkward, land, run_with_crash, crash_at):
    stream = land(
        "trip_records", *split_into_three_batches("trip_records", in_order=True)
    )
    result_df = run_with_crash(trips.track_repairs, stream, "repair", crash_at)
    assert_rows(result_df.drop("added_time"), select(awkward, "SELECT * FROM repair"))


def test_home_locations(awkward, land, run_with_crash):
    stream = land(
        "trip_records", *split_into_three_batches("trip_records", in_order=True)
    )
    result_df = run_with_crash(
        trips.track_home_locations, stream, "locations", "evening_counts@3"
    )
    expected_sql = "SELECT uid, location, location_trips, count(*) FROM homes JOIN evening_trips USING (uid) GROUP BY ALL"
    assert_rows(result_df, select(awkward, expected_sql))


def test_hourly_revenue(awkward, land, run_with_crash):
    stream = land("rentals", *split_into_three_batches("rentals", in_order=False))
    result_df = run_with_crash(
        rentals.track_hourly_revenue, stream, "hourly_revenue", "hourly_revenue@2"
    )
    hourly_sql = "SELECT date_trunc('hour', end_time), charge, count(*), sum(minutes), sum(charge) FROM billable"
    assert_rows(result_df, select(awkward, f"{hourly_sql} GROUP BY 1, 2"))


def test_accounts_are_debited_exactly_once(spark, awkward, land, run_with_crash):
    expected = {
        uid: (0, 0, balance, None)
        for uid, balance in generate_edge_case_tables()["accounts"]
    }
    for rent_id, uid, charge in sorted(
        select(awkward, "SELECT rent_id, uid, charge FROM billable")
    ):
        if uid in expected:
            rental_count, total_charge, balance, overdraft_rent_id = expected[uid]
            if balance is not None:
                balance, overdraft_rent_id = balance - charge, (
                    rent_id if 0 <= balance < charge else overdraft_rent_id
                )
            expected[uid] = (
                rental_count + 1,
                total_charge + charge,
                balance,
                overdraft_rent_id,
            )
    job = partial(
        rentals.track_accounts, accounts=read_dataset(spark, awkward, "accounts")
    )
    result_df = run_with_crash(
        job,
        land("rentals", *split_into_three_batches("rentals", in_order=True)),
        "accounts",
        "accounts@3",
    )
    assert_rows(result_df, [(uid, *state) for uid, state in expected.items()])


def test_sessionization_handles_out_of_order_rentals(awkward, land, run_with_crash):
    expected = []
    rental_starts = sorted(
        select(
            awkward,
            "SELECT uid, start_time, charge FROM billable WHERE uid IS NOT NULL",
        )
    )
    for uid, history in groupby(rental_starts, key=lambda row: row[0]):
        previous_start = datetime.min
        for _, start, charge in history:
            if start - previous_start > timedelta(minutes=30):
                expected.append((uid, start, start, 0, 0))
            _, session_start, _, rental_count, total_charge = expected.pop()
            expected.append(
                (uid, session_start, start, rental_count + 1, total_charge + charge)
            )
            previous_start = start
    stream = land("rentals", *split_into_three_batches("rentals", in_order=False))
    assert_rows(
        run_with_crash(rentals.track_sessions, stream, "sessions", "sessions@2"),
        expected,
    )


def test_late_rental_merges_sessions_across_month_boundary(land, run_with_crash):
    before, between, after = (
        datetime(2024, 1, 31, 23, 40) + timedelta(minutes=30 * n) for n in range(3)
    )
    stream = land(
        "rentals",
        [(1, 7, before, before), (2, 7, after, after)],
        [],
        [(3, 7, between, between)],
    )
    assert_rows(
        run_with_crash(rentals.track_sessions, stream, "sessions", "sessions@1"),
        [(7, before, after, 3, 3)],
    )


@pytest.mark.parametrize("crash_at", ["update_log@2", "user_info@3"])
def test_track_riders_handles_out_of_order_and_duplicate_updates(
    spark, awkward, land, run_with_crash, crash_at
):
    expected = {
        uid: (*values, 0) for uid, *values in select(awkward, "SELECT * FROM riders")
    }
    updates = select(
        awkward,
        "SELECT issued_at, update_id, uid, uname, phone, balance, amount FROM rider_updates",
    )
    for _, _, uid, uname, phone, raw_balance, amount in sorted(updates):
        if uid in expected:
            old_name, old_phone, balance, update_count = expected[uid]
            balance = balance if raw_balance is None else amount
            expected[uid] = (
                old_name if uname is None else uname,
                old_phone if phone is None else phone,
                None if balance is None else balance - Decimal(3),
                update_count + 1,
            )
    first, second, third = split_into_three_batches("user_updates", in_order=False)
    job = partial(riders.track_riders, riders=read_riders(spark, awkward))
    result_df = run_with_crash(
        job, land("user_updates", first, second, third, first), "user_info", crash_at
    )
    assert_rows(
        result_df.select("uid", "uname", "phone", "balance", "updates"),
        [(uid, *state) for uid, state in expected.items()],
    )


def trip(n, key):
    return make_trip_records(
        [
            make_trip(
                str(key),
                str(key),
                "A",
                "B",
                datetime(2024, 1, 1, 20) + timedelta(n % 90),
                60,
            )
        ],
        n,
    )[0]


def rental(n, key):
    return n, key, datetime(2024, 1, 1) + timedelta(n % 90), datetime(2024, 4, 1)


def rider_update(n, key):
    return n, datetime(2024, 1, 1) + timedelta(n % 90), str(key), None, None, "9"


@pytest.mark.parametrize(
    "job, source, row",
    [
        (trips.track_repairs, "trip_records", trip),
        (trips.track_home_locations, "trip_records", trip),
        (rentals.track_accounts, "rentals", rental),
        (rentals.track_sessions, "rentals", rental),
        (riders.track_riders, "user_updates", rider_update),
    ],
)
def test_single_late_row_updates_large_state_incrementally(
    spark, tmp_path, land, job, source, row
):
    def run_and_count_output_rows(*batches):
        job(
            land(source, *batches), str(tmp_path / "output"), *initial_state_args
        ).awaitTermination()
        return sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("output/**/*.parquet")
        )

    initial_state_exprs = {
        rentals.track_accounts: ["id AS uid", "9::decimal(18,2) AS money"],
        riders.track_riders: [
            "string(id) AS uid",
            "'' AS uname",
            "'' AS phone",
            "9::decimal(18,2) AS balance",
        ],
    }
    initial_state_args = (
        [spark.range(9_000).selectExpr(*initial_state_exprs[job])]
        if job in initial_state_exprs
        else []
    )
    history = [row(n, n) for n in range(9_000)]
    baseline_count = run_and_count_output_rows(history)
    assert 0 < run_and_count_output_rows(history, [row(9_000, 7)]) - baseline_count <= 3
