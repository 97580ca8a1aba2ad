"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. All stages except the
last return the ``documents`` schema. Every stage treats null text as empty, never truncates long text, accepts null
and duplicate ids, and returns an empty result for empty input. Extra columns pass through unchanged, regardless of
their names, until packing.
"""

from pyspark.sql import DataFrame, SparkSession

from slotcast.llm.exact_dedup import drop_exact_duplicates
from slotcast.llm.minhash import TensoredMinHash
from slotcast.llm.mixing import apply_mix
from slotcast.llm.near_dedup import drop_near_duplicates
from slotcast.llm.queries import (
    SOURCE_WEIGHTS,
    train_severity_model,
    build_training_sequences,
)
from slotcast.sources.tables import Warehouse
from slotcast.storage import checkpoint, scratch_folder


def filter_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``data_dir``.

    Documents with a probability of exactly 0.5 are kept. If there are no labels, all documents are kept.
    """
    return train_severity_model(spark, docs, data_dir).drop_toxic(docs)


def dedup_exact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep one row with the smallest id, even if rows are identical."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked if their five-word shingles overlap by at least 80%. Documents with no words are kept.
    """
    return drop_near_duplicates(docs, TensoredMinHash(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the source weights.

    Each row is emitted zero to three times with its original id. A null source is treated as a separate source.
    """
    return apply_mix(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row, including copies created by mixing, and pack the tokens into training sequences.

    Each sequence has ``ids`` (little-endian 16-bit integers), ``n_tokens`` (length before padding) and ``pieces``.
    Long documents span multiple sequences. Ties in piece order are broken by hash.
    """
    return build_training_sequences(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet. Pass a new ``output_dir`` to retain them."""
    docs = Warehouse(spark, data_dir).table("documents")
    with scratch_folder(spark) as scratch_dir:
        for name, stage in STAGES:
            path = f"{output_dir or scratch_dir}/{name}"
            stage(spark, docs, data_dir).write.parquet(path)
            docs = spark.read.parquet(path)
        return docs if output_dir else checkpoint(docs)
