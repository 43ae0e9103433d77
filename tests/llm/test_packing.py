import cProfile
import os
import pstats
import zlib
from collections import defaultdict
from itertools import groupby, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokeworks.llm import packing, queries, tokens
from spokeworks.llm.tokens import Encoder
from spokeworks.session import settings as session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus,
    corpus_database,
    generate_text,
    make_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

PARTS = [
    *"aAJIsS'.,!1 \n\t\x0b\x1c\x85 ̌̇ΣİéŽ中🙂",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "Word",
]
TEXTS = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(PARTS)).map("".join)), min_size=1
)


def read_vocabulary(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def assert_gapless(chunks, sequence_length):
    position = 0
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.sequence_id, chunk.offset) == divmod(position, sequence_length)
        assert 0 < chunk.length <= sequence_length - chunk.offset
        position += chunk.length


@pytest.mark.parametrize(
    "name, by_words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_ids_match_reference_tokenizer(name, by_words):
    encoder = Encoder(read_vocabulary(name))
    tokenizer = Tokenizer.from_str(read_vocabulary(name))
    assert encoder._by_words == by_words

    @settings(max_examples=1_000, deadline=None)
    @given(TEXTS)
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(make_texts(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_encoder_makes_fewer_python_calls_than_distinct_words():
    text = generate_text(3, 40_000)
    encoder = Encoder(read_vocabulary())
    with cProfile.Profile() as profile:
        ids, _ = encoder.encode(make_texts([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(read_vocabulary())
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert pstats.Stats(profile).total_calls < len(set(text.split()))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_align_with_documents_across_batches_groups_and_cache_overflow(
    spark, monkeypatch, name
):
    monkeypatch.setattr(packing, "GROUP_BYTES", 6_000)
    monkeypatch.setattr(tokens, "CACHED_BYTES", 8_000)
    texts = [None] * 3 + [
        text
        for n in range(40)
        for text in (generate_text(n % 17, 50 + 9 * n), EDGE_CASE_TEXTS[n % 8])
    ]
    docs_df = (
        create_corpus(spark, enumerate(texts))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        chunks = packing.pack(
            docs_df, os.path.join(os.environ["TOKENIZER_DIR"], name), length=10**6
        ).collect()
    tokenizer = Tokenizer.from_str(read_vocabulary(name))
    expected = [
        (n, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for n, text in enumerate(texts)
    ]
    assert_rows(
        [(chunk.doc_id, np.frombuffer(chunk.ids, "<u4").tolist()) for chunk in chunks],
        expected,
    )


def test_full_cache_stays_bounded_and_retains_earliest_words(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_BYTES", 4_000)
    encoder = Encoder(read_vocabulary())
    encoder.encode(make_texts(["zyzzyva"]))
    for text in (generate_text(n, 300) for n in range(20)):
        encoder.encode(make_texts([text]))
        cached_words = encoder._known.to_pylist()
        assert b"zyzzyva " in cached_words
        assert sum(map(len, cached_words)) <= 4_000 + len(text)


def test_tasks_on_same_worker_share_word_cache(spark):
    get_encoder = tokens.broadcast_encoder(spark, read_vocabulary())
    texts = [make_texts([f"task{n}"]) for n in range(24)]

    def encode_and_count_cached(n):
        get_encoder().encode(texts[n])
        return os.getpid(), sum(
            word.startswith(b"task") for word in get_encoder()._known.to_pylist()
        )

    cache_counts = sorted(
        spark.sparkContext.parallelize(range(24), 24)
        .map(encode_and_count_cached)
        .collect()
    )
    assert max(count for _, count in cache_counts) > 1
    for _, tasks in groupby(cache_counts, lambda task: task[0]):
        counts = [count for _, count in tasks]
        assert counts == list(range(1, len(counts) + 1))


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = packing.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_packing_round_trips_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, generate_text(1, 99))] * 3,
        (20, "other"),
        (21, generate_text(2, 120_000)),
    ]
    rows += [(None, "no id"), (None, "no id"), (None, None), (22, generate_text(1, 99))]
    packed_df = packing.pack(
        with_conflicting_columns(create_corpus(spark, rows)), length=100
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 100, 7).collect()
    }
    assert_gapless(chunks, 100)
    unpacked = defaultdict(list)
    tokenizer = Tokenizer.from_str(read_vocabulary())
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset : chunk.offset + chunk.length
        ]
        unpacked[chunk.doc_id, chunk.copy, chunk.doc_tokens] += ids.tolist()
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    assert_rows([(key[0], ids) for key, ids in unpacked.items()], expected)
    last_sequence = sequences[max(sequences)]
    padding = (
        0 if last_sequence.n_tokens.bit_count() == 1 else 100 - last_sequence.n_tokens
    )
    assert (
        np.frombuffer(last_sequence.ids, "<u4")[last_sequence.n_tokens :].tolist()
        == [7] * padding
    )


def test_packing_clusters_similar_documents_and_separates_duplicates(spark):
    alphabets = ["abcd", "efgh", "ijkl"]
    rows = [
        (n, generate_text(n, 2_000, alphabets[n % 3], alphabets[n % 3]))
        for n in range(60)
    ]
    chunks = (
        packing.pack(create_corpus(spark, rows + rows))
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    doc_order = [chunk.doc_id for chunk in chunks]
    assert doc_order[:60] == doc_order[60:]
    assert len(list(groupby(doc_id % 3 for doc_id in doc_order[:60]))) <= 8


def test_empty_corpus_returns_no_chunks(spark):
    assert packing.pack(create_corpus(spark, [])).collect() == []


def test_packed_pieces_matches_reference_on_sample_data(spark, sample):
    chunks = queries.packed_pieces(spark, sample).collect()
    tokenizer = Tokenizer.from_str(read_vocabulary())
    texts = corpus_database(sample).sql("SELECT doc_id, text FROM documents").fetchall()
    ids = {
        doc_id: np.array([*tokenizer.encode(text or "").ids, 1], "<u4")
        for doc_id, text in texts
    }
    assert_gapless(chunks, 2048)
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))
    for doc_id, start, length, checksum, doc_tokens, *_ in chunks:
        assert (checksum, doc_tokens) == (
            zlib.crc32(ids[doc_id][start : start + length]),
            len(ids[doc_id]),
        )
