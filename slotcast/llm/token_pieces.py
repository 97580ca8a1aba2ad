"""Tokenise documents and split them into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from slotcast.llm.rows import blocks, text_or_empty
from slotcast.llm.vocabulary import broadcast_tokenizer

ID_BYTES = 4
_WORDS_PER_BATCH = 64
# Word cache limits: the number of slots, and the maximum bytes and token ids per slot.
_CACHE_SLOTS = 2**20
_MAX_BYTES_PER_SLOT = 20
_MAX_IDS_PER_SLOT = 9


def tokenize_to_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    id_bytes: int = ID_BYTES,
) -> DataFrame:
    """Encode each text without special tokens, append ``end_id``, and split it if it exceeds ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids``, packed as little-endian unsigned integers of ``id_bytes`` bytes each. A null or empty text yields one
    piece containing only ``end_id``. Rows with null or duplicate ids are also encoded. Other columns are ignored.
    """
    get_encoder = broadcast_tokenizer(
        docs.sparkSession, tokenizer_path, CachedWordEncoder
    )
    end_bytes = end_id.to_bytes(id_bytes, "little")

    def encode_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "content"):
            encoded = [
                ids + end_bytes
                for ids in get_encoder().encode(batch["content"].to_pylist(), id_bytes)
            ]
            pieces = [
                (row, pos)
                for row, ids in enumerate(encoded)
                for pos in range(0, len(ids), capacity * id_bytes)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take([row for row, _ in pieces]),
                    "start": [pos // id_bytes for _, pos in pieces],
                    "doc_tokens": [len(encoded[row]) // id_bytes for row, _ in pieces],
                    "ids": [
                        encoded[row][pos : pos + capacity * id_bytes]
                        for row, pos in pieces
                    ],
                }
            )

    texts_df = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("content")
    )
    pieces_df = texts_df.mapInArrow(
        encode_and_split, "doc_id long, start long, doc_tokens long, ids binary"
    )
    return pieces_df.selectExpr(
        "doc_id", "start", f"length(ids) DIV {id_bytes} AS length", "doc_tokens", "ids"
    )


class CachedWordEncoder:
    """Encode texts with a ``tokenizers`` definition, using a fixed-size word cache to reduce tokenizer calls.

    Word-level caching is safe for byte-level tokenizers with the standard split pattern. All other tokenizers
    receive whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.by_word = _supports_word_cache(json.loads(definition))
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level token has one character per byte.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        id_dtype = np.min_scalar_type(len(self.token_bytes) - 1)
        fields = [
            ("word", f"S{_MAX_BYTES_PER_SLOT}"),
            ("n_bytes", "u1"),
            ("n_ids", "u1"),
            ("ids", id_dtype, _MAX_IDS_PER_SLOT),
        ]
        self.known = np.zeros(_CACHE_SLOTS, fields)

    def encode(self, texts: list[bytes], id_bytes: int = ID_BYTES) -> list[bytes]:
        if id_bytes < self.known["ids"].itemsize:
            raise ValueError(f"the ids of this tokenizer do not fit {id_bytes} bytes")
        texts = [text.decode(errors="replace").encode() for text in texts]
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = (
            _mark_word_boundaries(content)
            if self.by_word
            else np.zeros(len(content) + 1, bool)
        )
        # A trailing space must not be treated as the start of the next text's first word.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        flat_ids = ids.values.to_numpy()
        splits = ids.offsets.to_numpy()[np.searchsorted(offsets, text_offsets)].tolist()
        return [
            flat_ids[start:end].astype(f"<u{id_bytes}").tobytes()
            for start, end in zip(splits, splits[1:])
        ]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. Cache misses are tokenised and, if they fit, overwrite their slots."""
        word_bytes = words.to_numpy(False)
        n_bytes = pc.binary_length(words).to_numpy()
        slots = (
            np.fromiter(map(hash, word_bytes), np.int64, len(word_bytes)) % _CACHE_SLOTS
        )
        entries = self.known[slots]
        cache_keys = word_bytes.astype(self.known["word"].dtype)
        [misses] = np.nonzero(
            (entries["word"] != cache_keys) | (entries["n_bytes"] != n_bytes)
        )
        cached_ids = _to_list_array(
            entries["n_ids"],
            entries["ids"][np.arange(_MAX_IDS_PER_SLOT) < entries["n_ids"][:, None]],
        )

        n_ids, flat_ids = self._ask(
            b"".join(word_bytes[misses]), np.r_[0, n_bytes[misses].cumsum()]
        )
        fits = (n_bytes[misses] <= _MAX_BYTES_PER_SLOT) & (n_ids <= _MAX_IDS_PER_SLOT)
        updates = np.zeros(fits.sum(), self.known.dtype)
        updates["word"], updates["n_bytes"], updates["n_ids"] = (
            cache_keys[misses[fits]],
            n_bytes[misses[fits]],
            n_ids[fits],
        )
        updates["ids"][np.arange(_MAX_IDS_PER_SLOT) < n_ids[fits, None]] = flat_ids[
            np.repeat(fits, n_ids)
        ]
        self.known[slots[misses[fits]]] = updates

        row_indices = np.arange(len(words))
        row_indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, _to_list_array(n_ids, flat_ids)]).take(
            row_indices
        )

    def _ask(
        self, content: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise concatenated words and return the token count per word and the flattened token ids.

        Per-call overhead exceeds the cost of encoding a word, so words with a leading space are batched into one
        call. The ids are then mapped back to words using each token's byte length.
        """
        joins_previous = np.zeros(len(offsets), bool)
        if self.by_word:
            joins_previous[:-1] = _mark_leading_spaces(content)[offsets[:-1]] & (
                np.diff(offsets) > 1
            )
            joins_previous[::_WORDS_PER_BATCH] = False
        batches = [
            content[start:end].decode()
            for start, end in pairwise(offsets[~joins_previous].tolist())
        ]
        batch_ids = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in batches
        ]
        flat_ids = np.fromiter(chain.from_iterable(batch_ids), self.known["ids"].dtype)
        if not self.by_word:
            return np.fromiter(map(len, batch_ids), np.int64), flat_ids
        return (
            np.diff(
                np.searchsorted(self.token_bytes[flat_ids].cumsum(), offsets, "right")
            ),
            flat_ids,
        )


def _to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], lengths]).cumsum(dtype=np.int32), values
    )


def _byte_class(members: Iterable[int]) -> bytes:
    member_set = set(members)
    return bytes(byte in member_set for byte in range(256))


# In UTF-8, every whitespace character is ASCII or starts with C2, E1, E2 or E3. Special tokens start with "<".
_MAYBE_NON_WORD_BYTES = _byte_class(b"< \t\n\v\f\r\xc2\xe1\xe2\xe3")
_LETTER_BYTES = _byte_class(byte for byte in range(128) if chr(byte).isalpha())
_TERMINATOR_BYTES = _byte_class(b".,!?\n")


def _mark_leading_spaces(content: bytes) -> np.ndarray:
    """Return a mask of the byte offsets of spaces that directly precede a word."""
    maybe_non_word = np.frombuffer(content.translate(_MAYBE_NON_WORD_BYTES), bool)
    mask = np.zeros(len(content) + 1, bool)
    mask[:-2] = (np.frombuffer(content, np.uint8)[:-1] == ord(" ")) & ~maybe_non_word[
        1:
    ]
    return mask


def _mark_word_boundaries(content: bytes) -> np.ndarray:
    """Mark offsets that no token can span: before a word's leading space, and between a letter and a terminator."""
    is_letter, is_terminator = (
        np.frombuffer(content.translate(table), bool)
        for table in (_LETTER_BYTES, _TERMINATOR_BYTES)
    )
    is_boundary = _mark_leading_spaces(content)
    is_boundary[1:-1] |= is_letter[:-1] & is_terminator[1:]
    return is_boundary


def _supports_word_cache(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and set(ByteLevel.alphabet()) <= dict(spec["model"]["vocab"]).keys()
        and not (
            spec["model"].get("continuing_subword_prefix")
            or spec["model"].get("end_of_word_suffix")
        )
        and all(
            token["content"].startswith("<") and token["content"].isascii()
            for token in spec["added_tokens"]
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" .,!?\n")
            for token in spec["added_tokens"]
        )
    )
