import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeworks.llm import spotsigs
from spokeworks.llm.__main__ import main
from spokeworks.llm.corpus import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus,
    min_reachable_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows


def reference_signatures(text, chain_length=2, distance=1):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    signatures = set()
    last_anchor = 0
    for i, word in enumerate(words):
        last_anchor = i if word in spotsigs.ANCHORS else last_anchor
        if not 0 < i - last_anchor <= spotsigs.MAX_GAP:
            content_words = [
                candidate
                for candidate in words[i + 1 : i + 60]
                if candidate not in spotsigs.ANCHORS
            ]
            signatures.add(
                (word, *content_words[distance - 1 :: distance][:chain_length])
            )
    return signatures


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


@pytest.mark.parametrize("chain, distance", [(2, 1), (3, 2)])
def test_signature_similarity_matches_jaccard_with_length_filter(
    spark, chain, distance
):
    text = generate_text(1, 400)
    long_text = generate_text(2, 120_000)
    anchorless_text = generate_text(3, 200, "xyz", "zzz")
    pairs = [(a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS]
    pairs += [
        (text, text[:prefix_length] + generate_text(4, 20))
        for prefix_length in range(0, 2_000, 200)
    ]
    pairs += [
        (text, text.upper().replace(" ", ", ")),
        (long_text, f"{long_text} the very end"),
        (anchorless_text, anchorless_text[:-200]),
    ]
    signature_cols = [
        spotsigs.signatures(F.col(name), chain, distance).alias(f"of_{name}")
        for name in "ab"
    ]
    signatures_df = create_corpus(spark, pairs, "a string, b string").select(
        "a", "b", *signature_cols
    )
    a = F.col("of_a")
    b = F.col("of_b")
    similarity_df = signatures_df.select(
        "a",
        "b",
        spotsigs.jaccard_similarity(a, b, 0.4),
        spotsigs.format_signatures(a) == spotsigs.format_signatures(b),
    )
    for *texts, similarity, same_fingerprint in similarity_df.collect():
        smaller, larger = sorted(
            (reference_signatures(text, chain, distance) for text in texts), key=len
        )
        assert similarity == pytest.approx(
            jaccard(smaller, larger) if len(smaller) >= 0.4 * len(larger) else 0,
            abs=1e-12,
        )
        assert same_fingerprint == (smaller == larger)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_near_duplicate_components_match_brute_force(spark, threshold):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(9, 200)} of copy {n}" for n in range(40)),
    ]
    for group_id in range(12):
        sentences = [generate_text(100 * group_id + n, 12) for n in range(14)]
        texts += [
            " ".join(sentences[rng.randint(0, 6) : rng.randint(7, 14)])
            for _ in range(10)
        ]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (3, generate_text(7, 30)),
        (None, texts[20]),
        (None, "nobody"),
    ]
    ids = [row[0] for row in rows]
    signature_sets = [reference_signatures(row[1]) for row in rows]
    adjacency = np.array(
        [[jaccard(a, b) >= threshold for a in signature_sets] for b in signature_sets]
    )
    actual_df = spotsigs.near_duplicates(
        with_conflicting_columns(create_corpus(spark, rows)), threshold
    )
    assert_rows(actual_df, zip(ids, min_reachable_ids(ids, adjacency)))


def test_empty_corpus_returns_no_rows(spark):
    assert spotsigs.near_duplicates(create_corpus(spark, [])).collect() == []


def test_cli_assigns_exact_duplicates_to_same_component(spark, sample, tmp_path):
    main(["signature_components", sample, f"{tmp_path}/groups"])
    components_df = spark.read.parquet(f"{tmp_path}/groups").join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    assert (
        components_df.groupBy("text")
        .agg(F.countDistinct("component_id").alias("n"))
        .filter("n <> 1")
        .isEmpty()
    )
