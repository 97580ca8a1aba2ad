"""Shingling and MinHash sketches: the executor-side parts of near-duplicate detection."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from slotcast.llm.rows import blocks

# The 64-bit golden ratio constant, an odd multiplier that mixes low bits into high bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 2048
_MIN_BITMAP_BITS = 2048
_BITMAP_WORDS_PER_BATCH = 2**18


@dataclass(frozen=True)
class TensoredMinHash:
    """Defines the near-duplicate criteria and the tensored LSH tables used to find candidate pairs.

    Each text gets ``collections`` half-keys, each computed from ``hashes`` minhashes, and every pair of half-keys
    forms the key of one table. The defaults give 276 tables of 8 minhashes from only 96 minhashes, where standard
    banding would compute 2,208. The false negative rate is 6e-5 at Jaccard similarity 0.8, and 6e-7 at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    collections: int = 24
    hashes: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.collections < 2
            or self.hashes < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"impossible settings: {self}")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share fewer than two half-keys, and so collide in no table."""
        p_match = similarity**self.hashes
        return (1 - p_match) ** (self.collections - 1) * (
            1 + (self.collections - 1) * p_match
        )

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``content`` with the ``size``, half-keys and parity ``bitmap`` of its shingle set."""
        for batch in blocks(batches, "content"):
            shingle_sets = [
                self._shingle_hashes(content)
                for content in batch["content"].to_pylist()
            ]
            yield (
                batch.drop_columns("content")
                .append_column("size", pa.array(map(len, shingle_sets), pa.int64()))
                .append_column(
                    "halves",
                    pa.array(map(self._half_keys, shingle_sets), pa.list_(pa.int64())),
                )
                .append_column(
                    "bitmap", pa.array(map(_parity_bitmap, shingle_sets), pa.binary())
                )
            )

    def list_shingles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace ``content`` with the hashes of its distinct ``shingles``."""
        for batch in blocks(batches, "content"):
            shingle_sets = [
                self._shingle_hashes(content).view(np.int64)
                for content in batch["content"].to_pylist()
            ]
            yield batch.drop_columns("content").append_column(
                "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
            )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Union components with near duplicates across a tile's two blocks, returning a (node, parent) row per union.

        Candidate pairs are verified closest first, by comparing their full, unhashed shingle sets. Pairs that are
        already in the same component are skipped, so a dense cluster costs one comparison per member.
        """
        sides = [
            tile.filter(pc.equal(tile["block"], tile[side]))
            for side in ("first_block", "second_block")
        ]
        distances = (
            self.plausible_partners(*sides)
            if all(map(len, sides))
            else np.empty((0, 0))
        )
        is_candidate = np.isfinite(distances)
        on_diagonal = tile["first_block"][0] == tile["second_block"][0]
        pairs = np.argwhere(np.triu(is_candidate) if on_diagonal else is_candidate)
        get_shingles = cache(
            lambda side, row: self._shingles(sides[side]["content"][row].as_py())
        )
        first_components, second_components = (
            side["component"].to_pylist() for side in sides
        )
        parents: dict[int, int] = {}
        for first, second in pairs[np.argsort(distances[tuple(pairs.T)])].tolist():
            parent = _find_root(parents, first_components[first])
            node = _find_root(parents, second_components[second])
            if parent != node:
                first_shingles = get_shingles(0, first)
                second_shingles = get_shingles(1, second)
                total_size = len(first_shingles) + len(second_shingles)
                if total_size - 2 * len(
                    first_shingles & second_shingles
                ) <= self.allowed_difference(total_size):
                    parents[node] = parent
        return pa.table(
            {
                "node": pa.array([*parents], pa.int64()),
                "parent": pa.array([*parents.values()], pa.int64()),
            }
        )

    def allowed_difference(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference of two near-duplicate sets whose sizes sum to ``total_size``."""
        numerator, denominator = self.ratio
        return total_size * (denominator - numerator) // (denominator + numerator)

    def plausible_partners(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """Return pairwise sketch distances: at most 1 for candidate pairs, and infinity otherwise.

        Candidates share an LSH table key and pass the size and bitmap filters. Both filters use lower bounds on the
        symmetric difference, so neither can reject a true match.
        """
        left_keys, right_keys = (
            np.stack(side["halves"].to_numpy()) for side in (left, right)
        )
        match_counts = np.zeros((len(left), len(right)), np.uint16)
        for left_key, right_key in zip(left_keys.T, right_keys.T):
            match_counts += left_key[:, None] == right_key
        left_sizes = left["size"].to_numpy()[:, None]
        right_sizes = right["size"].to_numpy()
        max_diff = self.allowed_difference(left_sizes + right_sizes)
        unmerged = (
            left["component"].to_numpy()[:, None] != right["component"].to_numpy()
        )
        left_idx, right_idx = np.nonzero(
            unmerged & (match_counts >= 2) & (abs(left_sizes - right_sizes) <= max_diff)
        )
        hamming = _hamming_distances(
            left["bitmap"].to_pylist(), right["bitmap"].to_pylist(), left_idx, right_idx
        )
        distances = np.full(match_counts.shape, np.inf)
        limits = max_diff[left_idx, right_idx]
        distances[left_idx, right_idx] = np.where(
            hamming <= limits, hamming / np.maximum(limits, 1), np.inf
        )
        return distances

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a (numerator, denominator) pair."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @cached_property
    def _multipliers(self) -> np.ndarray:
        random_ints = np.random.default_rng(self.seed).integers(
            2**32, size=(self.collections * self.hashes, 1)
        )
        return random_ints.astype(np.uint32) | np.uint32(1)

    @cached_property
    def _key_weights(self) -> np.ndarray:
        shape = (self.collections, self.hashes)
        return np.random.default_rng(self.seed + 1).integers(
            2**64, size=shape, dtype=np.uint64
        ) | np.uint64(1)

    def _shingles(self, content: bytes) -> set[tuple[bytes, ...]]:
        # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
        words = content.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def _shingle_hashes(self, content: bytes) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, content.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for start in range(1, width):
            hashes = (
                hashes ^ (hashes >> np.uint64(32))
            ) * _GOLDEN_RATIO_64 + word_hashes[start : start + len(hashes)]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def _half_keys(self, shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return np.empty(0, np.int64)
        values = (
            ((shingles ^ (shingles >> np.uint64(32))) * _GOLDEN_RATIO_64)
            >> np.uint64(32)
        ).astype(np.uint32)
        chunks = (
            values[start : start + _SHINGLES_PER_BATCH]
            for start in range(0, len(values), _SHINGLES_PER_BATCH)
        )
        minhashes = np.min(
            [(self._multipliers * chunk).min(axis=1) for chunk in chunks], axis=0
        )
        return (
            (minhashes.reshape(self._key_weights.shape) * self._key_weights)
            .sum(axis=1)
            .view(np.int64)
        )


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        node, child = parents[node], node
        parents[child] = parents.get(node, node)
    return node


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap by toggling one bit per shingle.

    Shared shingles cancel out, so the Hamming distance of two bitmaps is at most their sets' symmetric difference.
    """
    n_bits = max(_MIN_BITMAP_BITS, 1 << len(shingles).bit_length())
    toggle_counts = np.bincount(
        (shingles % np.uint64(n_bits)).astype(np.int64), minlength=n_bits
    )
    return np.packbits(toggle_counts % 2 == 1).tobytes()


def _hamming_distances(
    left: list[bytes], right: list[bytes], left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the Hamming distances between the bitmaps ``left[left_idx]`` and ``right[right_idx]``.

    The longer bitmap of each pair is XOR-folded to the length of the shorter one.
    """
    widths = (
        np.minimum(
            np.array([len(b) for b in left])[left_idx],
            np.array([len(b) for b in right])[right_idx],
        )
        // 8
    )
    distances = np.zeros(len(left_idx), np.int64)
    for width in np.unique(widths).tolist():
        pairs = np.flatnonzero(widths == width)
        for chunk in np.array_split(
            pairs, 1 + len(pairs) * width // _BITMAP_WORDS_PER_BATCH
        ):
            if len(chunk):
                diff_bits = _fold_bitmaps(left, left_idx[chunk], width) ^ _fold_bitmaps(
                    right, right_idx[chunk], width
                )
                distances[chunk] = np.bitwise_count(diff_bits).sum(axis=1)
    return distances


def _fold_bitmaps(bitmaps: list[bytes], indices: np.ndarray, width: int) -> np.ndarray:
    unique_indices, inverse = np.unique(indices, return_inverse=True)
    matrices = (
        np.frombuffer(bitmaps[index], np.uint64).reshape(-1, width)
        for index in unique_indices.tolist()
    )
    return np.stack([np.bitwise_xor.reduce(matrix) for matrix in matrices])[inverse]
