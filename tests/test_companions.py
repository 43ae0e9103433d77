import random
from datetime import datetime, timedelta

import pytest

from spokeworks.definitions import get_query_sql
from spokeworks.domain import read_trips
from spokeworks.reports.companions import find_companions
from spokeworks.reports.queries import riding_companions
from tests.support import (
    assert_rows,
    open_database,
    make_trip_records,
    make_trip,
    write_data,
)

NOON = datetime(2024, 1, 1, 12)


@pytest.mark.parametrize("crowd", [1, 12])
def test_departure_skew_handling_preserves_all_matches(spark, tmp_path, crowd):
    rng = random.Random(crowd)
    start_times = [NOON + timedelta(hours=6 * n) for n in range(7)]
    trips = [
        make_trip(
            f"b{n}",
            f"u{rng.randrange(40)}",
            "A",
            rng.choice("BBC"),
            start + timedelta(seconds=offset),
            60,
        )
        for n in range(330)
        for start, offset in [
            (
                rng.choice(start_times),
                rng.choice([-121, -120, -1, 0, 0, 0, 119, 120, 241]),
            )
        ]
    ]
    data_dir = write_data(tmp_path, trip_records=make_trip_records(trips))
    expected = open_database(data_dir).sql(get_query_sql(riding_companions)).fetchall()
    assert len(expected) > 100
    assert_rows(find_companions(read_trips(spark, data_dir), crowd=crowd), expected)


def test_skewed_departure_avoids_join_explosion(spark, tmp_path):
    """A self-join of these 60,000 riders would produce 1.8 billion pairs."""
    trips = [make_trip("b", f"u{n}", "A", "B", NOON, 60) for n in range(60_000)]
    trips += [
        make_trip("b", uid, "C", "D", NOON + timedelta(days), 60)
        for uid in ("u1", "u2")
        for days in (1, 2)
    ]
    actual_df = riding_companions(
        spark, write_data(tmp_path, trip_records=make_trip_records(trips))
    )
    assert_rows(actual_df, [("u1", "u2", 3, NOON, NOON + timedelta(2))])
