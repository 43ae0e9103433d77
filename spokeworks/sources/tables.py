"""Versioned Parquet tables with atomic commits and a log of applied changes.

Each write goes to a new directory under ``data/``. A small JSON manifest under ``versions/`` then lists the
directories that make up the table. Readers use the latest manifest, so they always see a consistent snapshot,
and a failed job leaves only an orphaned directory. Nothing is overwritten or deleted. A table supports only
one writer at a time.

A job that changes a few keys of a large table writes only their rows, as an upsert (:meth:`Table.revise`).
Upserts are merged on read: for each key, readers take the rows from the latest directory that contains it.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from spokeworks.scratch import output_folder
from spokeworks.sources.filesystem import Location
from spokeworks.sources.views import REMOVED, view_statement

MAX_TEXT_LENGTH = 255
REMEMBERED_CHANGES = 1_000
FOLDERS_PER_MERGE = 8

_PERIOD = "_period"


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


class TableMissingError(RuntimeError):
    """Raised when accessing a table that has no committed version."""


@dataclass(frozen=True)
class TableSpec:
    """The schema, constraints and update rules of a keyed table.

    ``columns`` lists the string columns in file order: non-null, and at most ``max_length`` characters.
    ``key`` is the primary key and defaults to the first column. ``on_update`` maps columns to SQL expressions
    that are applied to every updated row after the update's own assignments. If ``checked`` is false, column
    constraints are not enforced, except that the key must be non-null.
    """

    columns: tuple[str, ...]
    key: tuple[str, ...] = ()
    on_update: Mapping[str, str] = field(default_factory=dict)
    max_length: int = MAX_TEXT_LENGTH
    checked: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", tuple(self.columns))
        object.__setattr__(self, "key", tuple(self.key) or self.columns[:1])
        if not self.columns or len(set(self.columns)) < len(self.columns):
            raise ValueError("a table needs columns with distinct names")
        if not set(self.key) <= set(self.columns):
            raise ValueError(f"key {self.key} is not among the columns {self.columns}")

    @property
    def schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def unchecked(self) -> TableSpec:
        """A copy that enforces only the key and update rules, for rows stored without column validation."""
        return replace(self, checked=False)


class Table:
    """A snapshot of a table at the time it was opened, plus any changes committed through this instance.

    A write may include a ``change`` label, such as the name of a delivery. The label is committed atomically
    with the rows, so a restarted job can check ``changes`` to see what it has already applied. Only the
    latest ``REMEMBERED_CHANGES`` labels are retained.

    A write may also specify ``period``, a date expression to partition by. Each partition is stored in its
    own directory, so that later jobs can read only the partitions they need.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._state = {
            "version": 0,
            "schema": None,
            "spec": None,
            "changes": [],
            "folders": [],
        }
        self._state |= {"name": None, "revised_by": []}
        if version := version or self._newest_version():
            self._state |= json.loads(self._version_file(version).read_text())

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def is_blank(self) -> bool:
        """Whether the table has no data directories yet."""
        return not self._state["folders"]

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise TableMissingError(self.path)
        return StructType.fromJson(self._state["schema"])

    @property
    def spec(self) -> TableSpec | None:
        return TableSpec(**self._state["spec"]) if self._state["spec"] else None

    @property
    def changes(self) -> list[str]:
        """The labels of committed changes, oldest first."""
        return [label for label, _ in self._state["changes"]]

    @property
    def versions(self) -> dict[str, int]:
        """A mapping from each change label to the version it was committed in."""
        return dict(self._state["changes"])

    @property
    def current_change(self) -> str | None:
        """The change label of the current version, if any."""
        return {version: label for label, version in self._state["changes"]}.get(
            self.version
        )

    @property
    def periods(self) -> set[str]:
        """The partition values that contain rows, as ISO dates."""
        return {folder["period"] for folder in self._state["folders"]} - {None}

    def as_of(self, change: str) -> Table:
        """Return the snapshot committed with the given change label."""
        return Table(self.spark, self.path, self.versions[change])

    def read(
        self,
        periods: Collection[str] | None = None,
        change: str | None = None,
        since: int = 0,
    ) -> DataFrame:
        """Read the table, optionally pruning data directories by partition, change label or minimum version."""
        folders = [
            f
            for f in self._state["folders"]
            if change in (None, f["change"]) and f["version"] >= since
        ]
        return self._current(
            [
                folder
                for folder in folders
                if periods is None or folder["period"] in periods
            ]
        )

    def read_narrowed(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the rows that pass ``key_filter``, a filter on the upsert key that is pushed down to the scan."""
        return self._current(self._state["folders"], key_filter)

    def register(self, name: str) -> Table:
        """Register a catalog view, refreshed on every commit, so that any Spark job can read the table by name."""
        is_new, self._state = name != self._state["name"], self._state | {"name": name}
        self._refresh_view()
        if is_new:
            self._publish(self.current_change)
        return self

    def define(
        self, spec: TableSpec, extra_columns: Mapping[str, str] | None = None
    ) -> Table:
        """Create an empty table with the spec's string columns and typed ``extra_columns``, if it doesn't exist."""
        if not self.exists:
            self._publish(
                schema=_widen_schema(spec.schema, extra_columns or {}).jsonValue(),
                spec=asdict(spec),
            )
        return self

    def create(self, rows: DataFrame, spec: TableSpec | None = None) -> Table:
        """Create a table from ``rows``. If it already exists, raise ``TableExistsError`` and leave it unchanged."""
        if self.exists:
            raise TableExistsError(self.path)
        return self.replace(rows, spec=spec)

    def append(
        self, rows: DataFrame, change: str | None = None, period: Column | None = None
    ) -> Table:
        """Append rows by column name, creating the table if needed. Missing columns are filled with nulls.

        After the first write, an empty append without a change label creates no new version.
        """
        rows = self._conform(rows) if self.exists else rows
        new_folders = self._write(rows, change, period)
        if change or self.is_blank or not self._read(new_folders).isEmpty():
            self._publish(
                change,
                schema=rows.schema.jsonValue(),
                folders=self._state["folders"] + new_folders,
            )
        return self

    def replace(
        self,
        rows: DataFrame,
        change: str | None = None,
        spec: TableSpec | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> Table:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        If given, ``check`` validates the written data and can raise to abort the commit.
        """
        spec_dict = asdict(spec) if spec else self._state["spec"]
        folders = self._write(rows, change)
        if check:
            check(self._read(folders, rows.schema))
        self._publish(
            change,
            schema=rows.schema.jsonValue(),
            spec=spec_dict,
            folders=folders,
            revised_by=[],
        )
        return self

    def revise(
        self,
        rows: DataFrame,
        key: Sequence[str],
        change: str | None = None,
        removed: DataFrame | None = None,
    ) -> Table:
        """Upsert ``rows``, replacing all existing rows with the same ``key``.

        Keys in ``removed`` are deleted unless they also appear in ``rows``. Only the affected keys are written.
        """
        if not self.exists:
            return self.replace(rows, change)
        if self._state["revised_by"] not in ([], list(key)):
            raise ValueError(f"{self.path} is revised by {self._state['revised_by']}")
        self._state, rows = self._state | {"revised_by": list(key)}, self._conform(rows)
        if removed is not None:
            rows = rows.unionByName(
                removed.select(*key, F.lit(True).alias(REMOVED)),
                allowMissingColumns=True,
            )
        self._publish(
            change,
            folders=self._merged(self._state["folders"] + self._write(rows, change)),
        )
        return self

    def compact(self) -> Table:
        """Compact the small data directories that repeated appends leave in each partition."""
        folders = self._state["folders"]
        partitions = [
            [f for f in folders if f["period"] == period]
            for period in (None, *sorted(self.periods))
        ]
        if len(
            compacted := [
                folder for partition in partitions for folder in self._merged(partition)
            ]
        ) < len(folders):
            self._publish(folders=compacted)
        return self

    def add_columns(self, column_types: Mapping[str, str]) -> Table:
        """Add nullable columns, given as names and SQL types. No data is rewritten: existing rows read as null."""
        self._publish(schema=_widen_schema(self.schema, column_types).jsonValue())
        return self

    def _version_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/versions/{version:08d}.json")

    def _newest_version(self) -> int:
        """Find the latest version by binary search, relying on version numbers being contiguous.

        This avoids listing the thousands of manifests that a streaming job can produce.
        """
        upper_bound = 1
        while self._version_file(upper_bound).exists():
            upper_bound *= 4
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._version_file(version).exists(),
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        columns = set(rows.columns)
        if unknown_columns := columns - set(self.schema.names):
            raise ValueError(
                f"{self.path} has no columns named {sorted(unknown_columns)}"
            )
        return rows.select(
            *[
                (rows[c.name] if c.name in columns else F.lit(None))
                .cast(c.dataType)
                .alias(c.name)
                for c in self.schema
            ]
        )

    def _read(self, folders: list[dict], schema: StructType | None = None) -> DataFrame:
        if not folders:
            return self._conform(self.spark.range(0).select()).limit(0)
        return self.spark.read.schema(schema or self.schema).parquet(
            *[f"{self.path}/{f['path']}" for f in folders]
        )

    def _current(
        self,
        folders: list[dict],
        key_filter: Callable = lambda rows: rows,
        marks: bool = False,
    ) -> DataFrame:
        """Read ``folders``, keeping the latest rows per upsert key, if any. Set ``marks`` to retain tombstones."""
        if not (key := self._state["revised_by"]) or not folders:
            return key_filter(self._read(folders))
        schema = _widen_schema(self.schema, {REMOVED: "boolean"})
        dfs = [
            self._read([folder], schema).withColumn("_age", F.lit(index))
            for index, folder in enumerate(folders)
        ]
        rank = F.rank().over(Window.partitionBy(*key).orderBy(F.desc("_age")))
        df = (
            key_filter(reduce(DataFrame.union, dfs))
            .withColumn("_rank", rank)
            .filter("_rank = 1")
            .select(schema.names)
        )
        return df if marks else df.filter(F.isnull(REMOVED)).drop(REMOVED)

    def _merged(self, folders: list[dict]) -> list[dict]:
        """Compact the latest directories once enough are similar in size, which limits write amplification."""
        merge_start, merge_size = len(folders), 0
        while len(folders) >= FOLDERS_PER_MERGE and merge_start:
            previous_size = Location(
                self.spark, f"{self.path}/{folders[merge_start - 1]['path']}"
            ).size()
            if previous_size > 2 * merge_size > 0:
                break
            merge_start = merge_start - 1
            merge_size = merge_size + previous_size
        if len(folders) - merge_start < FOLDERS_PER_MERGE:
            return folders
        (compacted,) = self._write(
            self._current(folders[merge_start:], marks=merge_start > 0), None
        )
        return [*folders[:merge_start], compacted | {"period": folders[-1]["period"]}]

    def _write(
        self, rows: DataFrame, change: str | None, period: Column | None = None
    ) -> list[dict]:
        folder = f"data/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        entry = {
            "path": folder,
            "version": self.version + 1,
            "change": change,
            "period": None,
            "columns": rows.columns,
        }
        if period is None:
            rows.write.parquet(f"{self.path}/{folder}")
            return [entry]
        rows.withColumn(_PERIOD, period).write.partitionBy(_PERIOD).parquet(
            f"{self.path}/{folder}"
        )
        return [
            entry
            | {"path": f"{folder}/{name}", "period": name.removeprefix(f"{_PERIOD}=")}
            for name in Location(self.spark, f"{self.path}/{folder}").children()
            if name.startswith(f"{_PERIOD}=")
        ]

    def _publish(self, change: str | None = None, **updates: object) -> None:
        version = self.version + 1
        changes = list(
            (self.versions | ({} if change is None else {change: version})).items()
        )
        state = {
            **self._state,
            **updates,
            "version": version,
            "changes": changes[-REMEMBERED_CHANGES:],
        }
        self._version_file(version).publish_text(json.dumps(state))
        self._state = state
        self._refresh_view()

    def _refresh_view(self) -> None:
        if name := self._state["name"]:
            folders = self._state["folders"]
            key = self._state["revised_by"]
            self.spark.sql(
                view_statement(
                    name,
                    Location(self.spark, self.path).uri(),
                    self.schema,
                    folders,
                    key,
                )
            )


def _widen_schema(schema: StructType, column_types: Mapping[str, str]) -> StructType:
    for name, sql_type in column_types.items():
        if name.lower() in {existing_name.lower() for existing_name in schema.names}:
            raise ValueError(f"there is already a column named {name}")
        schema = StructType([*schema, StructField(name, DataType.fromDDL(sql_type))])
    return schema


def output_table(spark: SparkSession, output_dir: str | None, name: str) -> Table:
    """Open the named table under ``output_dir``, or under a new scratch directory if none is given."""
    return Table(spark, f"{output_folder(spark, output_dir)}/{name}")


def publish(
    rows: DataFrame, output_dir: str | None, name: str, spec: TableSpec | None = None
) -> DataFrame:
    """Overwrite an output table with ``rows`` and return the stored data."""
    return (
        output_table(rows.sparkSession, output_dir, name)
        .replace(rows, spec=spec)
        .read()
    )
