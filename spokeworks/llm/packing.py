"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's hashed token counts are projected to a low-dimensional space, and its Hilbert curve index in that
space is used as the sort key. Documents are range-sorted by this key, concatenated and split into fixed-length
sequences, so only the final sequence can need padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokeworks.llm.texts import (
    Texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from spokeworks.llm.tokens import broadcast_encoder
from spokeworks.operators.ordered import SlicedHistories, running_sum
from spokeworks.scratch import materialize

HASH_BUCKETS = 1024
DIMENSIONS = 6
BITS_PER_DIMENSION = 10
GROUP_BYTES = 1 << 23

PIECES_SCHEMA = (
    "doc_id long, copy long, curve_key long, doc_tokens long, start long, length long, sequence_id long, "
    "offset long, ids binary"
)


def pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    length: int = 2048,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize the documents, append ``eos_id`` to each and pack them into sequences of ``length`` tokens.

    Returns one row per document piece: ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``sequence_id`` and ``offset`` within the sequence, and ``ids`` as little-endian unsigned 32-bit integers. The
    tokenizer file is read on the driver and defaults to ``word_bpe_49k.json`` in the directory given by the
    ``TOKENIZER_DIR`` environment variable.

    A null or empty text is encoded as just ``eos_id``. Every row is packed. Rows that share an id are numbered by
    ``copy`` from 0, and each copy has its own pass along the curve to separate repeats of an upsampled document.
    Rows with a null id count as copies if their text is identical. Ties on the curve are broken by id. Other
    columns are ignored.
    """
    if length < 1:
        raise ValueError("a sequence must have room for a token")
    path = Path(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    definition = path.read_text(encoding="utf-8")
    id_dtype = np.min_scalar_type(
        max(eos_id, *Tokenizer.from_str(definition).get_vocab().values())
    )
    encoded_df = materialize(_encode_documents(docs, definition, eos_id, id_dtype))

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, token_ids in Texts.of(batch["ids"]).blocks():
                yield _split_into_pieces(
                    batch[rows], token_ids.data.view(id_dtype), length
                )

    return encoded_df.join(_compute_token_positions(encoded_df), "row").mapInArrow(
        split_documents, PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id`` with ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    The token ids are padded to ``length`` unless the token count is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_ids = F.when(F.bit_count("n_tokens") == 1, token_ids).otherwise(
        F.rpad(token_ids, 4 * length, F.lit(pad_id.to_bytes(4, "little")))
    )
    layout_columns = [
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    ]
    return sequences_df.select(
        "sequence_id", "n_tokens", *layout_columns, padded_ids.alias("ids")
    )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    keys = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis >> level) ^ keys) & 1
    return keys


def _curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    num_docs = len(offsets) - 1
    counts = np.bincount(
        offsets_to_parent_indices(offsets) * HASH_BUCKETS + token_ids % HASH_BUCKETS,
        minlength=num_docs * HASH_BUCKETS,
    )
    vectors = np.sqrt(
        counts.reshape(num_docs, HASH_BUCKETS)
        / np.maximum(np.diff(offsets), 1)[:, None]
    )
    # A unit vector's projections are roughly standard normal, so the logistic function makes them roughly uniform.
    points = 1 / (1 + np.exp(-1.7 * vectors @ projection))
    return hilbert_keys(
        np.rint(points * (2**BITS_PER_DIMENSION - 1)), BITS_PER_DIMENSION
    )


def _encode_documents(
    docs: DataFrame, definition: str, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    projection = np.random.default_rng(0).standard_normal((HASH_BUCKETS, DIMENSIONS))
    get_encoder = broadcast_encoder(docs.sparkSession, definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _iter_block_groups(batches):
            block_keys, blocks = zip(*group)
            for key_columns, (token_ids, offsets) in zip(
                block_keys, get_encoder().encode_blocks(blocks)
            ):
                token_counts = np.diff(offsets) + 1
                ids_with_eos = Texts(
                    np.insert(token_ids, offsets[1:], eos_id).astype(id_dtype),
                    lengths_to_offsets(token_counts),
                )
                yield pa.record_batch(
                    [
                        *key_columns,
                        _curve_keys(token_ids, offsets, projection),
                        token_counts,
                        ids_with_eos.to_arrow(),
                    ],
                    ["doc_id", "version", "curve_key", "doc_tokens", "ids"],
                )

    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text"),
        F.col("text").cast("binary").alias("text"),
    )
    encoded_df = texts_df.mapInArrow(
        encode, "doc_id long, version long, curve_key long, doc_tokens long, ids binary"
    )
    return encoded_df.withColumn("row", F.monotonically_increasing_id())


def _iter_block_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[list[pa.Array], Texts]]]:
    """Yield text blocks with their key columns in groups of about ``GROUP_BYTES``, regardless of batch size."""
    group, group_size = [], 0
    for batch in batches:
        for rows, texts in Texts.of(batch["text"]).blocks():
            group.append((batch[rows].columns[:2], texts))
            if (group_size := group_size + batch[rows].nbytes) >= GROUP_BYTES:
                yield group
                group, group_size = [], 0
    if group:
        yield group


def _compute_token_positions(encoded_df: DataFrame) -> DataFrame:
    """Return ``row``, ``copy`` and ``position``, the row's global token offset. Only keys and counts are sorted."""
    keys_df = encoded_df.drop("ids").withColumns(
        {"document": F.coalesce("doc_id", "version"), "corpus": F.lit(0)}
    )
    copies_df = (
        SlicedHistories.of(keys_df, ["document"], ["version", "row"])
        .scan(copy=running_sum(F.lit(1)))
        .rows
    )
    ordered_docs = SlicedHistories.of(
        copies_df, ["corpus"], ["copy", "curve_key", "document", "version", "row"]
    )
    return ordered_docs.scan(end=running_sum(F.col("doc_tokens"))).rows.select(
        "row",
        (F.col("copy") - 1).alias("copy"),
        (F.col("end") - F.col("doc_tokens")).alias("position"),
    )


def _split_into_pieces(
    docs: pa.RecordBatch, token_ids: np.ndarray, length: int
) -> pa.RecordBatch:
    doc_starts = docs["position"].to_numpy()
    doc_ends = doc_starts + docs["doc_tokens"].to_numpy()
    piece_counts = (doc_ends - 1) // length - doc_starts // length + 1
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(piece_counts))
    sequence_ids = concat_ranges(doc_starts // length, piece_counts)
    starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
    ends = np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * length)
    doc_metadata = docs.select(["doc_id", "copy", "curve_key", "doc_tokens"]).take(
        doc_indices
    )
    position_columns = [
        starts - doc_starts[doc_indices],
        ends - starts,
        sequence_ids,
        starts % length,
    ]
    return pa.record_batch(
        [
            *doc_metadata.columns,
            *position_columns,
            Texts(
                token_ids.astype("<u4"), lengths_to_offsets(ends - starts)
            ).to_arrow(),
        ],
        [*doc_metadata.column_names, "start", "length", "sequence_id", "offset", "ids"],
    )
