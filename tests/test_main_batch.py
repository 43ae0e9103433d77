"""Tests for the main batch jobs against hand-calculated results. Riders and phone numbers are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from spokeworks.operators.updates import update
from spokeworks.plans import queries, refresh
from spokeworks.plans.loading import load_feeds
from spokeworks.plans.settlement import MonthlyLedger, monthly_charges
from spokeworks.sources.datasets import read_dataset
from spokeworks.sources.tables import Table
from tests.support import (
    assert_matches_definition,
    assert_rows,
    make_trip_records,
    make_trip,
    write_data,
    write_files,
)

USERS = [
    "u1;Ann;555-0101;100",
    "u2;Bo;555-0102;50.5",
    "u3;小陈;555-0103;2",
    "u4;Dee;555-0104;20",
    "u1;Dup;555-0199;999",
]
TRIPS = [
    "b1;u1;A;2017/09/01-18:00:00;B;2017/09/01-18:30:59",
    "b1;u1;B;2017/09/02-18:00:00;C;2017/09/02-18:31:00",
    "b2;u1;A;2017/09/03-17:00:00;C;2017/09/03-18:00:00",
    "b2;u2;C;2017/09/04-19:00:00;B;2017/09/04-20:01:00",
    "b2;u2;B;2017/09/05-22:29:59;A;2017/09/05-23:59:59",
    "b3;u3;A;2017/09/06-22:29:00;B;2017/09/07-00:00:00",
    "b3;u9;A;2017/9/6-23:50:0;C;2017/9/7-0:0:0",
    "b1;u1;A;2017/09/01-18:00:00;Z;2017/09/09-19:00:00",
    "b4;u3;A;2017/09/08-08:00:00;B;bad",
    "b1;u3;C;2017/09/08-09:00:00;A;2017/09/08-08:59:30",
]
EXPECTED_FARES = [
    (30, 1),
    (31, 2),
    (60, 2),
    (61, 3),
    (90, 3),
    (91, 4),
    (10, 1),
    (None, None),
    (None, None),
]
EXPECTED_LOCATIONS = [
    ("u1", "C", 97),
    ("u2", "A", Decimal("47.5")),
    ("u3", None, 2),
    ("u4", None, 20),
]
EXPECTED_REPAIR = [
    ("b1", "A", 61),
    ("b2", "A", 211),
    ("b3", "B", 101),
    ("b3", "C", 101),
]


@pytest.fixture
def feeds(tmp_path):
    files = {
        "user/all.txt": "\n".join(USERS),
        "record/all.txt": "\n".join(TRIPS),
        "bike/all.txt": "b1\nb2\nb1\nb5\n",
    }
    return write_files(tmp_path / "feeds", files)


@pytest.fixture
def data(tmp_path):
    users = [(seq, *line.split(";")) for seq, line in enumerate(USERS)]
    return write_data(
        tmp_path / "data",
        user_info=users,
        trip_records=make_trip_records(line.split(";") for line in TRIPS),
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def assert_expected_tables(tables):
    assert_rows(
        tables["user_info"].read().select("uid", "location", "balance"),
        EXPECTED_LOCATIONS,
    )
    assert_rows(tables["record"].read().select("minutes", "charge"), EXPECTED_FARES)
    assert_rows(tables["repair"].read(), EXPECTED_REPAIR)


def versions(tables):
    return [table.version for table in tables.values()]


def test_load_feeds_registers_update_rule_without_applying_it(spark, tmp_path, output):
    feed_dir = write_files(
        tmp_path / "riders only",
        {"user/all.txt": "u1|Ann|1|100\nu2|Bo|2|n/a\nu3|Cy|3| 7"},
    )
    assert load_feeds(spark, feed_dir, output, separator="|")["record"].read().isEmpty()
    riders = Table(spark, f"{output}/user_info")
    updated_df = update(
        riders.read(),
        {"phone": F.lit("")},
        riders.spec.on_update,
        where=F.col("uid") != "u3",
    )
    assert_rows(riders.read().select("balance"), [("100",), ("n/a",), (" 7",)])
    assert_rows(updated_df.select("balance"), [("97.00",), (None,), (" 7",)])


def test_settlement_allows_negative_closing_balance(spark, data):
    closing_df = queries.settle_trip_charges(spark, data).select("uid", "closing")
    assert_rows(
        closing_df, [("u1", 92), ("u2", Decimal("41.5")), ("u3", -2), ("u4", 20)]
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.settle_balances,
        queries.upsert_riders,
        queries.repair_report_refresh,
        queries.home_location_refresh,
        queries.publish_trips_by_day,
    ],
)
def test_job_is_idempotent(spark, awkward, output, job):
    first_run_rows = job(spark, awkward, output).collect()
    assert_rows(job(spark, awkward, output), first_run_rows)


@pytest.mark.parametrize(
    "job", [queries.repair_report_refresh, queries.publish_trips_by_day]
)
def test_detects_late_arriving_duplicates_on_any_date(spark, tmp_path, job):
    days = [
        datetime(1000, 1, 1),
        datetime(1582, 10, 10),
        datetime(1970, 1, 1),
        datetime(9999, 12, 30),
    ]
    trips = [make_trip("b", "u", "A", "B", day, 600) for day in days]
    data_dir = write_data(
        tmp_path,
        trip_records=make_trip_records(trips)
        + make_trip_records(trips, 10, date(2024, 5, 1)),
    )
    assert_matches_definition(spark, job, data_dir)


def test_partitions_without_new_trips_are_not_rewritten(spark, tmp_path, output):
    def publish_batch(batch_name, *bike_days):
        trips = make_trip_records(
            make_trip(bid, "u", "A", "B", datetime(2024, 1, day), 60)
            for bid, day in bike_days
        )
        data_dir = write_data(tmp_path / batch_name, trip_records=trips)
        refresh.publish_by_day(
            output, read_dataset(spark, data_dir, "trip_records"), batch_name
        )
        return {
            day: set(tmp_path.glob(f"output/start_day=2024-01-0{day}/*.parquet"))
            for day in (1, 2)
        }

    files_before = publish_batch("first", ("b1", 1), ("b1", 2))
    files_after = publish_batch("second", ("b1", 1), ("b2", 2))
    assert (
        files_before[1]
        and files_after[1] == files_before[1]
        and files_after[2] > files_before[2]
    )


def test_ledger_and_accounts_reconcile_after_each_month(spark, tmp_path, output):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    rentals = [
        (1, 1, datetime(2024, 1, 5), datetime(2024, 1, 5)),
        (2, 1, datetime(2024, 2, 29), datetime(2024, 3, 1)),
    ]
    data_dir = write_data(
        tmp_path / "data", accounts=[(1, Decimal(2)), (2, Decimal(9))], rentals=rentals
    )
    accounts_df = read_dataset(spark, data_dir, "accounts")
    charges_df, months = monthly_charges(read_dataset(spark, data_dir, "rentals"))
    assert months == [january, march]

    assert MonthlyLedger(Table(spark, output), accounts_df).settle(charges_df, january)
    monthly_ledger = MonthlyLedger(Table(spark, output), accounts_df)
    assert_rows(monthly_ledger.accounts(), [(1, 1), (2, 9)])
    assert [
        monthly_ledger.settle(charges_df, month) for month in (january, march, march)
    ] == [False, True, False]
    assert_rows(monthly_ledger.accounts(), [(1, -3), (2, 9)])
    assert_rows(monthly_ledger.ledger(), [(1, january, 1, 1, 1), (1, march, 1, 4, -3)])
    with pytest.raises(ValueError):
        monthly_ledger.settle(charges_df, february)


def test_reports_late_rentals_and_settles_newer_months(spark, tmp_path, output):
    def settle_batch(batch_name, *rentals):
        rows = [
            (rent_id, 1, datetime(2024, month, 1), datetime(2024, month, 1))
            for rent_id, month in rentals
        ]
        data_dir = write_data(
            tmp_path / batch_name, accounts=[(1, Decimal(9))], rentals=rows
        )
        return queries.settle_by_month(spark, data_dir, output)

    settle_batch("first", (1, 1), (2, 3))
    ledger_df = settle_batch("second", (2, 3), (3, 1), (4, 2), (5, 4))
    assert_rows(
        ledger_df,
        [
            (1, date(2024, month, 1), 1, 1, balance)
            for month, balance in [(1, 8), (3, 7), (4, 6)]
        ],
    )
    assert_rows(
        Table(spark, f"{output}/late_rentals").read().select("rent_id"), [(3,), (4,)]
    )


def test_each_rider_file_is_merged_exactly_once(spark, tmp_path, output, monkeypatch):
    def upsert_batch(batch_name, **files):
        rows = [
            ("user", file, n, line)
            for file, lines in files.items()
            for n, line in enumerate(lines, 1)
        ]
        merged_df = queries.upsert_riders(
            spark, write_data(tmp_path / batch_name, file_lines=rows), output
        )
        return dict(merged_df.select("uid", "balance").collect())

    assert upsert_batch("first", a=["u;;;50"]) == {"u": 50}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        # Simulate a crash after the new file is listed but before it is merged.
        patch.setattr("spokeworks.plans.rider_updates.merge", lambda *_, **__: 1 / 0)
        upsert_batch("stopped", a=["u;;;50"], b=["v;;;10", "v;;;70"])
    assert upsert_batch("grown", a=["u;;;50"], b=["v;;;10", "v;;;70"], c=["w;;;1"]) == {
        "u": 50,
        "v": 10,
        "w": 1,
    }
    assert upsert_batch("reordered", a=["u;;;50"], b=["v;;;70", "v;;;10"]) == {
        "u": 50,
        "v": 67,
        "w": 1,
    }
