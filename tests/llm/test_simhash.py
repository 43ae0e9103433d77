import random

import numpy as np
import pytest
import xxhash

from spokeworks.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus,
    corpus_database,
    min_reachable_ids,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def are_close(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def brute_force(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(ids, fingerprints, min_reachable_ids(ids, are_close(fingerprints, 3)))
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_hamming_links_yield_same_components_as_all_pairs(spark, distance):
    rng = random.Random(distance)
    values = {0, 7, 2**63, 2**64 - 1}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(5):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    nodes = np.array(list(values), np.uint64).view(np.int64).tolist()
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    for src, dst in simhash.find_hamming_links(
        create_corpus(spark, zip(nodes), "node long"), len(nodes), distance
    ).collect():
        adjacency[nodes.index(src), nodes.index(dst)] = True
    assert min_reachable_ids(nodes, adjacency | adjacency.T) == min_reachable_ids(
        nodes, are_close(list(values), distance)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_finds_and_drops_near_duplicates_in_edge_case_rows(spark):
    long_text = generate_text(1, 120_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (60, long_text), (61, long_text.upper())]
    rows += [(50 - n, f"{generate_text(2, 700)} {n}") for n in range(20)]
    rows += [
        (62, "É a"),
        (63, "é a"),
        *[(64, generate_text(3, 9))] * 2,
        (64, "other"),
        (None, "ONE"),
        *[(None, "alone")] * 2,
    ]
    docs_df = with_conflicting_columns(create_corpus(spark, rows))
    expected = brute_force(rows)
    assert_rows(
        [
            (i, value % 2**64, component_id)
            for i, value, component_id in simhash.near_duplicates(docs_df).collect()
        ],
        expected,
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        {row for row, expected_row in zip(rows, expected) if row[0] == expected_row[2]},
    )


def test_empty_corpus_returns_no_rows(spark):
    assert simhash.near_duplicates(create_corpus(spark, [])).collect() == []


def test_simhash_components_match_brute_force_on_sample_data(spark, sample):
    expected = brute_force(
        corpus_database(sample).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert_rows(
        queries.simhash_components(spark, sample),
        [(i, f"{value:016x}", component_id) for i, value, component_id in expected],
    )
