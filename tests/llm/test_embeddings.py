import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeworks.llm import embeddings, proximity, queries
from spokeworks.llm.shards import Sharding
from spokeworks.llm.spherical import normalize_rows
from tests.llm.support import (
    create_corpus,
    corpus_database,
    min_reachable_ids,
    with_conflicting_columns,
)
from tests.support import assert_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(ids, vectors):
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    components = min_reachable_ids(ids, adjacency)
    return [
        (i, int(n) - 1, c, i is not None and i == c)
        for i, n, c in zip(ids, adjacency.sum(1), components)
    ]


def make_vectors_at_cosines(vectors, cosines, rng):
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def test_greedy_search_from_medoid_has_high_recall():
    vectors = normalize_rows(
        np.random.default_rng(0).standard_normal((1_000, 32))
    ).astype(np.float32)
    adjacency = proximity.build_graph(vectors, degree=16, beam=24)
    neighbors = proximity.greedy_search(
        vectors, adjacency, vectors, np.full((1_000, 1), proximity.medoid(vectors)), 24
    )
    assert adjacency.shape == (1_000, 16)
    assert (neighbors == np.arange(1_000)[:, None]).any(1).mean() > 0.97


@pytest.mark.usefixtures("as_on_a_cluster")
def test_finds_links_near_threshold_and_in_cluster_exceeding_shard_size(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.standard_normal((900, 64)))
    cluster = make_vectors_at_cosines(
        base[[0] * 800], np.repeat([0.997, 0.98], 400), rng
    )
    borderline = make_vectors_at_cosines(base[1:], rng.uniform(0.94, 0.97, 899), rng)
    vectors = np.vstack([base, borderline, cluster, base[5:9] * 3, base[:3]])
    ids = list(range(len(vectors)))
    df = create_corpus(spark, zip(ids, vectors.tolist()), SCHEMA)
    config = embeddings.IndexConfig(shard_size=150)
    result = np.array(
        sorted(embeddings.find_near_duplicates(df, index=config).collect())
    )
    expected = brute_force(ids, vectors)
    links = result[:, 1]
    true_links = np.array(expected)[:, 1]
    assert (links <= true_links).all()
    assert links.sum() >= 0.99 * true_links.sum()
    assert links[1:900].sum() >= 0.9 * true_links[1:900].sum()
    assert all(
        expected[int(component)][2] == expected[int(i)][2]
        for i, _, component, *_ in result
    )
    assert result[0, 4] >= 0.95


@pytest.mark.usefixtures("as_on_a_cluster")
def test_centroid_tree_bounds_shard_size_when_single_fit_is_insufficient(spark):
    vector = F.array(
        *[F.xxhash64("id", F.lit(axis)) % 1_000 / 1e3 for axis in range(16)]
    )
    nodes = spark.range(5_000).select(
        F.col("id").alias("node"),
        F.xxhash64("id").alias("rank"),
        vector.alias("vector"),
    )
    sharding = Sharding(
        width=16, threshold=0.95, overlap=2, max_centroids=5, sample_values=10_000
    )
    assignments = sharding.assign(nodes, count=5_000, wanted=100).toPandas()
    assert sorted(assignments["node"]) == list(range(5_000))
    assert (
        assignments["shards"]
        .map(lambda shards: 1 <= len(set(shards)) == len(shards) <= 2)
        .all()
    )
    assert assignments["shards"].explode().value_counts().max() < 400


@pytest.mark.usefixtures("as_on_a_cluster")
def test_centroid_tree_finds_links_without_double_counting(spark):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.standard_normal((800, 64)))
    cluster = make_vectors_at_cosines(base[[0] * 700], np.full(700, 0.998), rng)
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosines(base[1:], rng.uniform(0.94, 0.99, 799), rng),
            cluster,
        ]
    )
    ids = list(range(len(vectors)))
    df = create_corpus(spark, zip(ids, vectors.tolist()), SCHEMA)
    config = embeddings.IndexConfig(shard_size=150, max_centroids=10)
    links = np.array(
        sorted(embeddings.find_near_duplicates(df, index=config).collect())
    )[:, 1]
    true_links = np.array(brute_force(ids, vectors))[:, 1]
    assert (links <= true_links).all()
    assert (links[-700:] == 700).all()
    assert links[1:800].sum() >= 0.9 * true_links[1:800].sum()


def test_low_recall_widens_search_and_warns_when_retries_are_exhausted(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.standard_normal((300, 64)))
    df = create_corpus(
        spark,
        enumerate(
            np.vstack(
                [base, make_vectors_at_cosines(base, np.full(300, 0.951), rng)]
            ).tolist()
        ),
        SCHEMA,
    )
    low_recall_config = embeddings.IndexConfig(
        shard_size=20, overlap=1, sample_values=30 * 64
    )
    result = embeddings.find_near_duplicates(df, index=low_recall_config).toPandas()
    assert (
        result["recall"][0] == pytest.approx(result["n_links"].mean())
        and result["recall"][0] >= 0.95
    )
    monkeypatch.setattr(embeddings, "WIDENINGS", 0)
    with pytest.warns(UserWarning, match="recall"):
        embeddings.find_near_duplicates(df, index=low_recall_config)


@pytest.mark.parametrize("max_centroids", [1_000, 30])
def test_finds_rare_links_outside_audit_sample_and_reports_null_recall(
    spark, max_centroids
):
    rng = np.random.default_rng(4)
    base = normalize_rows(rng.standard_normal((2_000, 64)))
    vectors = np.vstack(
        [base, make_vectors_at_cosines(base[:60], np.full(60, 0.951), rng)]
    )
    df = create_corpus(spark, enumerate(vectors.tolist()), SCHEMA)
    low_recall_config = embeddings.IndexConfig(
        shard_size=50, overlap=1, max_centroids=max_centroids
    )
    result = (
        embeddings.find_near_duplicates(df, index=low_recall_config, audit_size=1)
        .toPandas()
        .sort_values("vec_id")
    )
    assert result["n_links"][-60:].sum() >= 0.9 * 60
    assert list(result["vec_id"]) == list(range(2_060))
    assert not result["n_links"][60:-60].any() and result["kept"][:-60].all()
    assert result["recall"].isna().all()


def test_audit_scales_with_table_size_and_is_independent_of_block_size(
    spark, monkeypatch
):
    vector = F.array(
        *[
            F.xxhash64(F.col("id") % 5_000, F.lit(axis)) % 1_000 / 1e3
            for axis in range(64)
        ]
    )
    nodes = spark.range(10_000).select(
        F.col("id").alias("node"), vector.alias("vector"), F.lit(3).alias("copies")
    )
    vector_set = embeddings._VectorSet(
        nodes.withColumn("digest", F.array("node")), 64, 10_000, 0.95
    )
    audit_rows = vector_set._brute_force(10).collect()
    assert 70 < len(audit_rows) < 130 and {row.true_links for row in audit_rows} == {3}
    monkeypatch.setattr(embeddings, "AUDIT_BLOCK_VALUES", 40 * 64)
    assert_rows(vector_set._brute_force(10), audit_rows)


def test_link_missed_in_first_shard_is_counted_once_across_later_shards(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    original_members = embeddings._VectorSet._members
    base = normalize_rows(rng.standard_normal((20, 64)))
    vectors = np.vstack(
        [base, make_vectors_at_cosines(base, np.full(20, 0.97), rng), base[:2]]
    )
    all_shards_columns = {"shards": F.lit([0, 1, 2]), "core": F.lit(False)}
    monkeypatch.setattr(
        Sharding,
        "assign",
        lambda _, nodes, count, wanted: nodes.withColumns(all_shards_columns),
    )
    monkeypatch.setattr(
        embeddings._VectorSet,
        "_members",
        lambda *args: original_members(*args).where("shard > 0"),
    )
    result = embeddings.find_near_duplicates(
        create_corpus(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    assert result.where("n_links > 0").count() == 42
    assert_rows(result.drop("recall"), brute_force(list(range(42)), vectors))


def test_find_near_duplicates_handles_edge_cases(spark):
    valid_rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, -0.0]), (3, [-1.0, 0.0])]
    valid_rows += [(None, [9.0, 1.0]), (None, [0.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    other_dim_rows = [
        (30, [1.0, 0.0, 0.0]),
        (31, [1e300, 0.0, 1e298]),
        (32, [1e-300, 0.0, 0.0]),
        (33, [1.0] * 5_000),
    ]
    df = with_conflicting_columns(
        create_corpus(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), *other_dim_rows],
            SCHEMA,
        )
    )
    expected = brute_force(
        [i for i, _ in valid_rows], np.array([vector for _, vector in valid_rows])
    )
    expected += [(i, 0, i, True) for i in [*range(10, 22), 33]] + [
        (i, 2, 30, i == 30) for i in (30, 31, 32)
    ]
    assert_rows(embeddings.find_near_duplicates(df).drop("recall"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        embeddings.find_near_duplicates(create_corpus(spark, [], SCHEMA)).collect()
        == []
    )


def test_embedding_components_match_brute_force_on_sample_data(spark, sample):
    ids, vectors = zip(
        *corpus_database(sample)
        .sql("SELECT vec_id, embedding FROM embeddings")
        .fetchall()
    )
    assert_rows(
        queries.embedding_components(spark, sample).drop("recall"),
        brute_force(ids, np.array(vectors)),
    )


def test_large_near_duplicate_cluster_avoids_pair_enumeration(spark):
    near_duplicate = F.array(
        *[1 + (F.xxhash64("id", F.lit(axis)) % 1_000) / 1e4 for axis in range(8)]
    )
    df = spark.range(6_000).select(
        F.col("id").alias("vec_id"), near_duplicate.alias("embedding")
    )
    result = embeddings.find_near_duplicates(
        df, index=embeddings.IndexConfig(shard_size=20), audit_size=50
    )
    assert_rows(result, [(n, 5_999, 0, n == 0, 1.0) for n in range(6_000)])
