"""Sample documents that resemble a target corpus, using importance weights on hashed n-grams (Xie et al., 2023)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log, when

from slotcast.functions.sql import unique_column_name
from slotcast.llm.hashed_ngrams import NgramHasher, TokenizedBlock, select_text_bytes
from slotcast.llm.rows import blocks, seeded_id_hashes, row_key, text_or_empty
from slotcast.operators.lookup import prepare_join_table
from slotcast.operators.panel import with_row_index
from slotcast.storage import checkpoint_with_metric

# Log values are floored to thousandths and stored as integers, so sums are exact in any order.
FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class ImportanceModel:
    """Holds the log-likelihood ratio (``gains``) of each feature bucket in the target versus the source corpus."""

    hasher: Broadcast[NgramHasher]
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        n_buckets: int = 10_000,
        with_pairs: bool = True,
        head_size: int = 2**15,
    ) -> ImportanceModel:
        """Fit the model on the ``text`` feature counts of both tables. Add-one smoothing allows either to be empty.

        Duplicate rows are each counted. ``head_size`` limits the broadcast size and does not affect the result.
        """
        hasher = docs.sparkSession.sparkContext.broadcast(
            NgramHasher.fit(docs, n_buckets, with_pairs, head_size)
        )
        source_counts, target_counts = (
            count_features_by_bucket(df, hasher) + 1.0 for df in (docs, target)
        )
        ratios = (
            target_counts * source_counts.sum() / (source_counts * target_counts.sum())
        )
        return cls(
            hasher,
            np.array(
                [
                    math.floor(FIXED_POINT_SCALE * math.log(ratio))
                    for ratio in ratios.tolist()
                ]
            ),
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``key``, ``n_words``, ``n_features`` and log importance ``weight``.

        The weight is the sum of the features' log-likelihood ratios, and is 0 if the text is null or has no words.
        Other columns are ignored.
        """
        hasher, log_ratios = self.hasher, self.gains

        def compute_weights(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches, "content"):
                tokens = TokenizedBlock.of(batch["content"])
                buckets, rows = hasher.value.buckets(tokens)
                inputs = {
                    "n_words": (tokens.rows, None),
                    "n_features": (rows, None),
                    "weight": (rows, log_ratios[buckets]),
                }
                totals = {
                    name: np.bincount(*args, len(batch)).astype(np.int64)
                    for name, args in inputs.items()
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "key": batch["key"]} | totals
                )

        texts = docs.select(
            "doc_id",
            row_key().alias("key"),
            text_or_empty().cast("binary").alias("content"),
        )
        schema = f"{texts.drop('content').schema.toDDL()}, n_words long, n_features long, weight long"
        return texts.mapInArrow(compute_weights, schema)


def count_features_by_bucket(
    docs: DataFrame, hasher: Broadcast[NgramHasher]
) -> np.ndarray:
    """Count the features of all texts by bucket. Each task shuffles at most one row per bucket, regardless of skew."""
    n_buckets = hasher.value.n_buckets

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in blocks(batches, "content"):
            counts += np.bincount(
                hasher.value.buckets(TokenizedBlock.of(batch["content"]))[0],
                minlength=n_buckets,
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    bucket_counts = (
        select_text_bytes(docs)
        .mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
    )
    collected = bucket_counts.toArrow()
    totals = np.zeros(n_buckets, np.int64)
    totals[collected["bucket"].to_numpy()] = collected["n"].to_numpy()
    return totals


def sample_by_weight(
    weights: DataFrame, share: float = 0.1, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add ``score`` and ``rank`` to the output of ``ImportanceModel.weigh``. Unsampled rows have a null rank.

    The score is the weight plus Gumbel noise, so taking the top scores samples without replacement in proportion to
    the importance weights. Of the rows with at least ``min_words`` words, the fraction ``share`` (rounded down) is
    sampled and ranked from 1. Ties are broken by ascending id, nulls last. Duplicate rows get the same score and
    consecutive ranks.

    Only these narrow rows are sorted, in range partitions that are indexed in parallel, so the sample can be any size.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share to draw must lie between 0 and 1")
    [id_hash] = seeded_id_hashes(seed, 1)
    gumbel_noise = floor(-FIXED_POINT_SCALE * log(-log((id_hash + 0.5) / 2**32)))
    is_eligible = f"n_words >= {int(min_words)}"
    scored = weights.withColumn("score", col("weight") + gumbel_noise)
    scored, n_eligible = checkpoint_with_metric(scored, f"count_if({is_eligible})")
    sample_size = math.floor(Fraction(str(share)) * n_eligible)
    ranked = with_row_index(
        scored.where(is_eligible),
        [],
        ["-score", "key", "monotonically_increasing_id()"],
        "rank",
    )
    sampled = ranked.withColumn(
        "rank", when(col("rank") < sample_size, col("rank") + 1)
    )
    return sampled.unionByName(
        scored.where(f"NOT {is_eligible}"), allowMissingColumns=True
    )


def filter_sampled(docs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the rows ranked by ``sample_by_weight``, with all columns. Duplicates are all kept if any is sampled."""
    key_col = unique_column_name(docs.columns, "_key")
    sampled_keys = prepare_join_table(
        samples.dropna(subset="rank").select(col("key").alias(key_col)).distinct()
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(sampled_keys, key_col, "left_semi")
        .drop(key_col)
    )
