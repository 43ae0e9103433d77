"""Check physical plan properties that affect performance on large inputs."""

import re

import pytest

from spokeworks.catalog import QUERIES
from spokeworks.domain import (
    CUTOFF,
    read_riders,
    read_trips,
    split_by_delivery_date,
    deduplicate_trips,
)
from spokeworks.plans import settlement
from spokeworks.sources.datasets import read_dataset
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize(
    "step, shuffles, unread",
    [
        (settlement.close_rider_books, 3, ["origin", "uname", "phone"]),
    ],
)
def test_main_steps_scan_trips_once_and_prune_unused_columns(
    spark, sample, step, shuffles, unread
):
    plan = physical_plan(step(read_riders(spark, sample), read_trips(spark, sample)))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sum("start_t" in scan for scan in scans) == 1
    assert not any(column in scan for scan in scans for column in unread)
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Pandas|Arrow|SinglePartition", plan)


def test_delivery_date_filter_is_pushed_down(spark, sample):
    _, later_df = split_by_delivery_date(
        read_dataset(spark, sample, "trip_records"), CUTOFF
    )
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(delivered_on",
        physical_plan(deduplicate_trips(later_df)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "peak_concurrent_rides",
        "riding_companions",
        "place_midnight_stock",
        "commute_flows",
    ],
)
def test_sweep_line_and_pairing_queries_avoid_single_partition_and_cross_joins(
    spark, awkward, name
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        physical_plan(QUERIES[name](spark, awkward)),
    )
