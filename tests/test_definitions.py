"""Test each exact query against its reference SQL definition."""

from datetime import datetime

import pytest

from spokeworks.catalog import QUERIES
from spokeworks.definitions import get_query_sql
from tests.support import (
    assert_matches_definition,
    assert_rows,
    make_trip_records,
    make_trip,
    write_data,
)

EXACT_QUERIES = [name for name, query in QUERIES.items() if get_query_sql(query)]
INCREMENTAL_QUERIES = [
    "settle_by_month",
    "repair_report_refresh",
    "publish_trips_by_day",
]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_edge_case_rows(spark, awkward, name):
    assert_matches_definition(spark, QUERIES[name], awkward)


@pytest.mark.parametrize(
    "name", [*INCREMENTAL_QUERIES, "rider_journeys", "bike_service_points"]
)
def test_query_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_definition(spark, QUERIES[name], empty)


def test_infers_destination_when_next_trip_has_invalid_end_time(spark, tmp_path):
    first, second, third = (
        make_trip("b", "u", origin, None, datetime(2024, 1, 1, hour), 60)
        for hour, origin in enumerate("ABC")
    )
    data_dir = write_data(
        tmp_path, trip_records=make_trip_records([first, (*second[:5], "junk"), third])
    )
    assert_rows(
        QUERIES["inferred_destinations"](spark, data_dir),
        [(1, "b", "B", 3_540), (2, "b", "C", None)],
    )
