"""Test word- and byte-level substring deduplication, including partitioning and merging, against brute force."""

import hashlib
import os
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeworks.llm import bwt, minimisers, queries, suffixes
from spokeworks.llm.substrings import remove_repeated_passages
from spokeworks.llm.suffixes import remove_repeated_bytes, deduplicate_substrings
from spokeworks.llm.texts import Texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus,
    corpus_database,
    generate_text,
    make_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows

PASSAGE = generate_text(0, 60, "abcdéñ中")
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[
        (100 - n, f"{generate_text(n, n % 30)}\n{PASSAGE}  {generate_text(-n, n % 7)}")
        for n in range(1, 40)
    ],
    *[(200 + n, generate_text(77, 90)) for n in range(5)],
    (210, generate_text(77, 90).replace(" the ", " THE ", 3)),
    (211, "ab " * 400),
    (212, f"{generate_text(78, 50)} between {generate_text(78, 50)}"),
    (213, "x" * 200),
    (214, "y" * 201),
    (215, f"{generate_text(79, 120_000)} {PASSAGE}"),
    (-(2**63), generate_text(80, 40)),
    (None, generate_text(80, 45)),
    *[(216, generate_text(81, 70))] * 2,
    (216, generate_text(82, 70)),
]


def runs(mask):
    index_runs = [
        list(run)
        for is_set, run in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    ]
    return [(run[0], run[-1] + 1) for run in index_runs]


def brute_force_passages(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words = split_words(text)
        removed = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            if (ngram := " ".join(words[start : start + window_size])) in seen:
                removed[start : start + window_size] = [True] * window_size
            seen.add(ngram)
        cleaned_text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            sum(removed),
            runs(removed),
            cleaned_text,
        )
    return [results[row] for row in rows]


def brute_force_bytes(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(raw[start : start + length])
        for raw in texts
        for start in range(len(raw) - length + 1)
    )
    for (doc_id, _), raw in zip(rows, texts):
        removed = bytearray(len(raw))
        for start in range(len(raw) - length + 1):
            if counts[hash(raw[start : start + length])] > 1:
                removed[start : start + length] = b"\1" * length
        yield doc_id, len(raw), sum(removed), runs(removed), bytes(
            byte for byte, is_removed in zip(raw, removed) if not is_removed
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=4),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_segments_cover_each_window_once_and_equal_windows_share_minimiser(
    strings, length, anchor_length
):
    units, actual = make_texts(strings).as_bytes(), []
    config = minimisers.WindowConfig(Texts.as_bytes, length, min(anchor_length, length))
    for start, end, minimiser, may_repeat in zip(*config.segments(units)):
        windows = [
            units.data[i : i + length].tobytes().decode()
            for i in range(start, end - length + 1)
        ]
        assert may_repeat or len(set(windows)) == len(windows)
        actual += [(window, minimiser) for window in windows]
    expected = [
        text[i : i + length] for text in strings for i in range(len(text) - length + 1)
    ]
    assert [window for window, _ in actual] == expected
    assert len(set(actual)) == len(dict(actual))


SHARDS = st.lists(
    st.lists(st.lists(st.sampled_from(b"\0a\xff"), max_size=30).map(bytes), min_size=1),
    min_size=1,
)


@settings(max_examples=300, deadline=None)
@given(SHARDS, st.integers(1, 35))
def test_bwt_merge_returns_suffix_order_and_lcp_array(shard_strings, depth):
    transforms = [bwt.transform(make_texts(strings)) for strings in shard_strings]
    strings = [
        shard[index]
        for shard, (_, order) in zip(shard_strings, transforms)
        for index in order
    ]
    sharded_bwt = bwt.ShardedBWT.of([symbols for symbols, _ in transforms])
    (order, lcp), (string_ids, suffix_lengths) = (
        sharded_bwt.interleave(depth),
        sharded_bwt.locate(),
    )
    merged = [
        strings[string_ids[row]][len(strings[string_ids[row]]) - suffix_lengths[row] :][
            :depth
        ]
        for row in order
    ]
    assert merged == sorted(
        raw[start : start + depth] for raw in strings for start in range(len(raw) + 1)
    )
    assert list(lcp) == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("crowded_bytes", [minimisers.SKEW_THRESHOLD_BYTES, 600])
def test_removes_repeated_passages_after_first_occurrence(
    spark, monkeypatch, crowded_bytes
):
    monkeypatch.setattr(minimisers, "BUCKET_BYTES", 4_000)
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(create_corpus(spark, ROWS)),
        crowded_bytes=crowded_bytes,
    )
    expected = [(*row, "theirs") for row in brute_force_passages(ROWS, 20)]
    assert_rows(
        cleaned_df.select("doc_id", "n_words", "n_removed", "spans", "kept", "version"),
        expected,
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("crowded_bytes", [minimisers.SKEW_THRESHOLD_BYTES, 600])
def test_removes_all_occurrences_of_repeated_bytes(spark, monkeypatch, crowded_bytes):
    monkeypatch.setattr(minimisers, "BUCKET_BYTES", 4_000)
    cleaned_df = remove_repeated_bytes(
        with_conflicting_columns(create_corpus(spark, ROWS)),
        crowded_bytes=crowded_bytes,
    )
    expected = [(*row, "theirs") for row in brute_force_bytes(ROWS, 200)]
    assert_rows(
        cleaned_df.select("doc_id", "n_bytes", "n_removed", "spans", "kept", "row"),
        expected,
    )


def test_deduplication_respects_utf8_character_boundaries(spark):
    # In UTF-8, é and © share their last byte, and é and è share their first byte.
    rows = [(1, "aé-same-éb"), (2, "c©-same-èd"), (3, None), (4, ""), (5, "untouché")]
    assert_rows(
        deduplicate_substrings(create_corpus(spark, rows), length=6),
        [(1, "ab"), (2, "cd"), *rows[2:]],
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_corpus_returns_no_rows(spark, remove):
    assert remove(create_corpus(spark, [])).collect() == []


def test_reports_match_brute_force_on_sample_data(spark, sample):
    rows = corpus_database(sample).sql("SELECT doc_id, text FROM documents").fetchall()
    expected_passages = [
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest())
        for row in brute_force_passages(rows, 20)
    ]
    expected_bytes = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in brute_force_bytes(rows, 200)
    ]
    assert_rows(queries.repeated_passages(spark, sample), expected_passages)
    assert_rows(queries.repeated_bytes(spark, sample), expected_bytes)


def test_skips_suffix_sort_for_text_sharing_only_short_phrases(spark, monkeypatch):
    # Synthetic texts: all share a phrase below the minimum repeat length, and two also share a full passage.
    phrase = generate_text(1, 80)[:150]
    passage = generate_text(2, 80)[:260]
    rows = [
        (
            n,
            f"{generate_text(10 + n, 60)} {phrase} {generate_text(500 + n, 60)} {passage * (n < 2)}",
        )
        for n in range(200)
    ]
    sorted_bytes = spark.sparkContext.accumulator(0)
    original_transform = suffixes._transform_shard

    def count_bytes_and_transform(segments):
        sorted_bytes.add(sum(map(len, segments["text"].to_pylist())))
        return original_transform(segments)

    monkeypatch.setattr(suffixes, "_transform_shard", count_bytes_and_transform)
    cleaned_df = remove_repeated_bytes(create_corpus(spark, rows))
    assert_rows(
        cleaned_df.select("doc_id", "n_bytes", "n_removed", "spans", "kept"),
        brute_force_bytes(rows, 200),
    )
    assert 2 * 200 <= sorted_bytes.value < 5_000


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(b"\0a\xff"), max_size=12).map(bytes),
    st.integers(1, 70),
    st.integers(0, 99),
)
def test_byte_window_hashes_match_iff_windows_are_equal(pattern, length, marker_offset):
    raw = (pattern * 20)[:marker_offset] + b"\x80" + pattern * 20
    windows = [raw[start : start + length] for start in range(len(raw) - length + 1)]
    hashes = make_texts([raw]).as_bytes().hashes(length).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
