"""Encode blocks of texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spokeworks.llm.texts import SPACE, Texts, lengths_to_offsets

CACHED_BYTES = 1 << 23
WORDS_PER_CALL = 256

# If per-word and whole-text encoding agree on this, the tokenizer ignores case and whitespace and splits on punctuation.
_PROBE_TEXT = "The  cat's hat,\tin 1984...\n\nÉtude. Naïve,really.Yes"
_EMPTY_BINARY_ARRAY = pa.array([], pa.binary())


class Encoder:
    """Tokenizer wrapper that caches token ids per word where possible, and otherwise encodes whole texts.

    Words stay in Arrow arrays, because handling them one by one in Python costs about as much as tokenising them.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = self._known_ids = _EMPTY_BINARY_ARRAY
        probe = Texts.of(pa.array([_PROBE_TEXT]))
        self._by_words = np.array_equal(
            next(self._encode_words([probe]))[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. No special tokens are added."""
        return next(self.encode_blocks([texts]))

    def encode_blocks(
        self, blocks: Sequence[Texts]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ``encode`` result for each block, deduplicating word lookups across blocks."""
        return (
            self._encode_words(blocks)
            if self._by_words and blocks
            else map(self._encode_whole, blocks)
        )

    def _encode_whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.strings()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_words(
        self, blocks: Sequence[Texts]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_blocks = [
            (words.to_arrow().dictionary_encode(), offsets)
            for words, offsets in map(_split_normalized_words, blocks)
        ]
        vocab = pa.concat_arrays(
            [dict_array.dictionary for dict_array, _ in word_blocks]
        ).dictionary_encode()
        ids, start = self._look_up(vocab.dictionary), 0
        for dict_array, word_offsets in word_blocks:
            encoded = Texts.of(
                ids.take(vocab.indices.slice(start, len(dict_array.dictionary))).take(
                    dict_array.indices
                )
            )
            start += len(dict_array.dictionary)
            yield encoded.data.view(np.uint32), encoded.offsets[word_offsets] // 4

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct ``words``, tokenising and storing any cache misses."""
        if (cache_offsets := Texts.of(self._known).offsets)[-1] > CACHED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            num_retained = np.searchsorted(cache_offsets[1:], CACHED_BYTES // 2)
            self._known, self._known_ids = (
                self._known[:num_retained],
                self._known_ids[:num_retained],
            )
        matches = pc.index_in(self._known, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_words = words.take(misses)
        self._known_ids = pa.concat_arrays([self._known_ids, self._tokenise(new_words)])
        self._known = pa.concat_arrays([self._known, new_words])
        return self._known_ids.take(cache_indices)

    def _tokenise(self, words: pa.Array) -> pa.Array:
        """Tokenise words in batches and return each word's ids as bytes. Each word must end with its only space."""
        text = Texts.of(words).data.tobytes().decode(errors="replace")
        bounds = np.append(
            0,
            np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == SPACE)
            + 1,
        )
        ids = array("I")
        offsets = np.zeros(len(bounds), np.int64)
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = bounds[start : start + WORDS_PER_CALL + 1]
            encoding = self._tokenizer.encode(
                text[batch[0] : batch[-1]], add_special_tokens=False
            )
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            offsets[start : start + len(batch)] = len(ids) + np.searchsorted(
                token_starts, batch - batch[0]
            )
            ids.fromlist(encoding.ids)
        return Texts(np.array(ids, np.uint32), offsets).to_arrow()


def broadcast_encoder(spark: SparkSession, definition: str) -> Callable[[], Encoder]:
    """Broadcast the tokenizer definition and return a getter for each Python worker's cached encoder.

    A worker deserialises a broadcast once and evicts it when it moves to other work. This doesn't affect the ids.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _split_normalized_words(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Return the words and per-text offsets. To reduce cardinality, ``Word,`` becomes ``word`` and ``,``."""
    data = texts.data
    punct_pos = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    prev_chars = data[punct_pos - 1] | 0x20
    punct_pos = punct_pos[(prev_chars >= ord("a")) & (prev_chars <= ord("z"))]
    words = Texts(
        np.insert(data, punct_pos, SPACE),
        texts.offsets + np.searchsorted(punct_pos, texts.offsets),
    ).as_words()
    starts = words.bounds[:-1]
    initials = words.data[starts]
    # A combining mark may compose with one case of a letter but not with the other.
    words.data[
        starts[
            (initials >= ord("A"))
            & (initials <= ord("Z"))
            & (words.data[starts + 1] < 0x80)
        ]
    ] |= 0x20
    return Texts(words.data, words.bounds), words.offsets
