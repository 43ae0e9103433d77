"""Registry of queries that can be run by name against a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spokeworks.estimates import queries as estimates
from spokeworks.inspection import evidence, values
from spokeworks.models import queries as models
from spokeworks.network import queries as network
from spokeworks.plans import queries as plans
from spokeworks.quality import queries as quality
from spokeworks.reports import queries as reports
from spokeworks.roster import queries as roster

Query = Callable[..., DataFrame]


def _requires_only_spark_and_data_dir(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


QUERIES: dict[str, Query] = {
    name: function
    for module in (
        plans,
        quality,
        roster,
        reports,
        values,
        evidence,
        network,
        estimates,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and _requires_only_spark_and_data_dir(function)
}


def is_batch_job(query: Query) -> bool:
    """Return whether a query is a batch job, which writes its own tables and reads its result back from them."""
    return (
        query.__module__ == plans.__name__
        and "output_dir" in inspect.signature(query).parameters
    )


def summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
