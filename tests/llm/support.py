"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.llm.texts import Texts
from spokeworks.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "é 中文 🙂 joined\x0bsplit",
    "12 345 ...",
    "\x00 nul \x1f",
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = "row doc version start size key node rank Score spans copies kept draw label predicted target".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int,
    num_words: int,
    alphabet: str = "abcdefghijklmnop",
    stop_words: str = "the of and to",
) -> str:
    """Generate a text of random words, about a quarter of which are stop words."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    return " ".join(
        rng.choice(stop_words.split()) if rng.random() < 0.25 else word
        for word in random_words
    )


def create_corpus(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_df(spark, list(rows), schema).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *[F.lit("theirs").alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]],
    )


def make_texts(strings: Iterable[str | bytes | None]) -> Texts:
    return Texts.of(pa.array(list(strings), pa.binary()))


def corpus_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def min_reachable_ids(ids: list, adjacency: np.ndarray) -> list:
    """Return the minimum id in each row's connected component (None if all null). ``adjacency`` must be symmetric."""
    component_ids = {}
    for root in range(len(ids)):
        if root not in component_ids:
            visited = np.arange(len(ids)) == root
            while (
                expanded := visited | adjacency[visited].any(0)
            ).sum() > visited.sum():
                visited = expanded
            rows = np.flatnonzero(visited)
            component_ids |= dict.fromkeys(
                rows,
                min((ids[row] for row in rows if ids[row] is not None), default=None),
            )
    return [component_ids[row] for row in range(len(ids))]
