"""Hash unigrams and bigrams into buckets with CRC-32, precomputing the hashes of frequent n-grams once per corpus.

A word is a run of digits, letters and non-ASCII characters, with A-Z lowercased. The *head* of the vocabulary is
broadcast: the CRC of each frequent word and the bucket of each frequent bigram. The *tail* is hashed on the fly, with
each bigram's CRC continuing from that of its first word. Both code paths map a feature to the same bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from slotcast.llm.rows import blocks, as_byte_buffer, text_or_empty

# Maps each byte to its lowercase form, or to 0 if it is a word delimiter.
_CASE_FOLD_TABLE = np.frombuffer(
    bytes(
        byte * (byte > 127 or bytes([byte]).isalnum()) for byte in range(256)
    ).lower(),
    np.uint8,
)
# Together with the number of entries, this bounds the memory footprint of the head.
_MAX_HEAD_WORD_LENGTH = 48
# Features that occur fewer times than this in a 1 MB block save too little work to be worth shuffling.
_MIN_FEATURE_COUNT = 3


class TokenizedBlock(NamedTuple):
    """Dictionary-encoded tokens of a block of texts: the ``distinct`` words, and each token's code and row index."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBlock:
        data, text_offsets = as_byte_buffer(texts)
        folded = _CASE_FOLD_TABLE[data]
        in_word = folded != 0
        prev_in_word = np.r_[False, in_word]
        prev_in_word[text_offsets] = False
        is_word_start = in_word & ~prev_in_word[:-1]
        word_bytes = folded[in_word]
        word_offsets = np.r_[np.flatnonzero(is_word_start[in_word]), len(word_bytes)]
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        n_words = np.diff(np.searchsorted(np.flatnonzero(is_word_start), text_offsets))
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.repeat(np.arange(len(texts)), n_words),
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return both word codes of each distinct bigram, then each occurrence's bigram code and row index."""
        same_row = self.rows[:-1] == self.rows[1:]
        keys = _encode_pair_keys(self.codes[:-1][same_row], self.codes[1:][same_row])
        distinct_keys, pair_codes = np.unique(keys, return_inverse=True)
        return (
            distinct_keys >> 32,
            distinct_keys & 0xFFFFFFFF,
            pair_codes,
            self.rows[1:][same_row],
        )


@dataclass(frozen=True)
class NgramHasher:
    """Hashes unigrams, and also bigrams if ``with_pairs`` is set. The head is only a cache and may be empty."""

    n_buckets: int
    with_pairs: bool
    head_words: pa.Array
    head_states: np.ndarray
    head_pairs: pa.Array
    head_pair_buckets: np.ndarray

    @classmethod
    def of(
        cls, n_buckets: int, with_pairs: bool, head: Sequence[bytes] = ()
    ) -> NgramHasher:
        """Build a hasher with precomputed hashes for ``head``, a list of unigrams and space-separated bigrams."""
        vocab = {
            word: i
            for i, word in enumerate(
                sorted({word for ngram in head for word in ngram.split(b" ")})
            )
        }
        pairs = [ngram for ngram in head if b" " in ngram]
        word_ids = np.array(
            [[vocab[word] for word in pair.split(b" ")] for pair in pairs], np.int64
        ).reshape(-1, 2)
        return cls(
            n_buckets,
            with_pairs,
            pa.array(list(vocab), pa.large_binary()),
            np.fromiter(map(crc32, vocab), np.int64),
            pa.array(_encode_pair_keys(*word_ids.T)),
            np.fromiter(map(crc32, pairs), np.int64) % n_buckets,
        )

    @classmethod
    def fit(
        cls, docs: DataFrame, n_buckets: int, with_pairs: bool, head_size: int
    ) -> NgramHasher:
        """Build a hasher whose head is the ``head_size`` most frequent features, aggregated from per-block counts."""

        def count_features(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches, "content"):
                yield from _find_frequent_features(
                    TokenizedBlock.of(batch["content"]), with_pairs
                )

        block_counts = select_text_bytes(docs).mapInArrow(
            count_features, "feature binary, n long"
        )
        counts = block_counts.groupBy("feature").agg(F.sum("n").alias("n"))
        head = (
            counts.orderBy(desc("n"), "feature")
            .limit(head_size)
            .select("feature")
            .toArrow()["feature"]
        )
        return cls.of(n_buckets, with_pairs, head.to_pylist())

    def buckets(self, tokens: TokenizedBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket and row index of every feature occurrence, including duplicates."""
        word_ids = _lookup_indices(self.head_words, tokens.distinct)
        crcs = np.empty(len(word_ids), np.int64)
        crcs[word_ids >= 0] = self.head_states[word_ids[word_ids >= 0]]
        crcs[word_ids < 0] = np.fromiter(
            map(crc32, tokens.distinct.filter(word_ids < 0).to_numpy(False)), np.int64
        )
        word_buckets = (crcs % self.n_buckets)[tokens.codes]
        if not self.with_pairs:
            return word_buckets, tokens.rows

        first, second, pair_codes, pair_rows = tokens.pairs()
        pair_ids = _lookup_indices(
            self.head_pairs,
            pa.array(_encode_pair_keys(word_ids[first], word_ids[second])),
        )
        pair_buckets = np.empty(len(pair_ids), np.int64)
        is_tail = pair_ids < 0
        pair_buckets[~is_tail] = self.head_pair_buckets[pair_ids[~is_tail]]
        suffixes = (
            b" " + word
            for word in tokens.distinct.take(second[is_tail]).to_numpy(False)
        )
        pair_buckets[is_tail] = (
            np.fromiter(map(crc32, suffixes, crcs[first[is_tail]].tolist()), np.int64)
            % self.n_buckets
        )
        return (
            np.r_[word_buckets, pair_buckets[pair_codes]],
            np.r_[tokens.rows, pair_rows],
        )


def select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(text_or_empty().cast("binary").alias("content"))


def _encode_pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack each pair of indices into one int64 key. The key is negative if either index is."""
    return first.astype(np.int64) << 32 | second


def _lookup_indices(value_set: pa.Array, values: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _find_frequent_features(
    tokens: TokenizedBlock, with_pairs: bool
) -> Iterator[pa.RecordBatch]:
    vocab = tokens.distinct.cast(pa.binary())
    is_short = pc.binary_length(vocab).to_numpy() <= _MAX_HEAD_WORD_LENGTH
    counts = np.bincount(tokens.codes)
    is_frequent = is_short & (counts >= _MIN_FEATURE_COUNT)
    yield pa.record_batch(
        {"feature": vocab.filter(is_frequent), "n": counts[is_frequent]}
    )
    if with_pairs:
        first, second, pair_codes, _ = tokens.pairs()
        counts = np.bincount(pair_codes)
        is_frequent = (
            is_short[first] & is_short[second] & (counts >= _MIN_FEATURE_COUNT)
        )
        bigrams = pc.binary_join_element_wise(
            vocab.take(first[is_frequent]), vocab.take(second[is_frequent]), b" "
        )
        yield pa.record_batch({"feature": bigrams, "n": counts[is_frequent]})
