"""SQL generation for catalog views, which let any Spark job read a stored table by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql.types import StructType

REMOVED = "_removed"


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def view_statement(
    name: str,
    path: str,
    schema: StructType,
    folders: Sequence[Mapping],
    key: Sequence[str],
) -> str:
    """Build the DDL for a view over ``folders``.

    If an upsert ``key`` is given, the view returns each key's rows from the latest directory that contains it.
    """

    def build_select(index: int, stored_columns: Sequence[str], source: str) -> str:
        types = {column.name: column.dataType.simpleString() for column in schema} | {
            REMOVED: "boolean"
        }
        exprs = [
            quoted(c) if c in stored_columns else f"CAST(NULL AS {t}) AS {quoted(c)}"
            for c, t in types.items()
        ]
        return f"SELECT {', '.join(exprs)}, {index} AS _age {source}"

    selects = [build_select(0, (), "WHERE false")]
    for (_, stored_columns), group in groupby(
        folders, lambda folder: (key and folder["path"], folder["columns"])
    ):
        pattern = f"{path}/{{{','.join(folder['path'] for folder in group)}}}"
        selects.append(
            build_select(
                len(selects), stored_columns, f"FROM parquet.{quoted(pattern)}"
            )
        )
    rank = (
        f"rank() OVER (PARTITION BY {', '.join(map(quoted, key))} ORDER BY _age DESC)"
        if key
        else "1"
    )
    return (
        f"CREATE OR REPLACE VIEW {'.'.join(map(quoted, name.split('.')))} AS "
        f"SELECT {', '.join(map(quoted, schema.names))} "
        f"FROM (SELECT *, {rank} AS _rank FROM ({' UNION ALL '.join(selects)})) WHERE _rank = 1 AND {REMOVED} IS NULL"
    )
