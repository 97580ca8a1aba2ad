"""Corpus queries that run each operator with production settings, given a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    crc32,
    expr,
    first,
    length,
    lower,
    sha1,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from slotcast.llm.exact_dedup import find_copies
from slotcast.llm.fill_in_middle import FillInMiddle
from slotcast.llm.html_extraction import extract_articles
from slotcast.llm.importance_resampling import ImportanceModel, sample_by_weight
from slotcast.llm.line_dedup import remove_repeated_lines
from slotcast.llm.minhash import TensoredMinHash
from slotcast.llm.mixing import plan_mix, cyclic_weights
from slotcast.llm.near_dedup import find_near_copies
from slotcast.llm.packing import assemble_sequences, pack_pieces, slice_ids
from slotcast.llm.page_archive import archive_pages, sha1_to_base32, read_pages
from slotcast.llm.pii import fit_detector
from slotcast.llm.pii_candidates import BASE_KINDS
from slotcast.llm.pii_examples import generate_synthetic_examples
from slotcast.llm.quality_rules import (
    REPEATED_PHRASES,
    TOO_SHORT,
    apply_cascade,
    plan_cascade,
)
from slotcast.llm.rows import small_batches
from slotcast.llm.token_counts import count_tokens
from slotcast.llm.token_pieces import ID_BYTES, tokenize_to_pieces
from slotcast.llm.toxicity import SeverityModel
from slotcast.llm.vocabulary import resolve_tokenizer_path
from slotcast.operators.lookup import prepare_join_table, lookup_join
from slotcast.sources.tables import Warehouse
from slotcast.storage import checkpoint, checkpoint_with_metric, scratch_folder

SOURCE_WEIGHTS = cyclic_weights([5, 2, 1])
SEQUENCE_TOKENS = 1024
TOKEN_LIMIT = 2048


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line passages that already occur earlier in the corpus."""
    return remove_repeated_lines(
        _load_documents(spark, data_dir).select("doc_id", "text")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linking texts that share 80% of their word bigrams."""
    return find_near_copies(
        _load_documents(spark, data_dir), TensoredMinHash(shingle_words=2)
    ).drop("key")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(_load_documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, after normalising whitespace."""
    duplicates = find_copies(_load_documents(spark, data_dir))
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files and read back their metadata. The files are kept only if ``output_dir`` is set."""
    metrics = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1_to_base32(sha1("payload")),
    }
    with scratch_folder(spark) as temp_dir:
        archive_pages(Warehouse(spark, data_dir).table("pages"), output_dir or temp_dir)
        pages = read_pages(spark, output_dir or temp_dir, **metrics)
        return checkpoint(pages.select("page_id", *metrics, "record_type", "refers_to"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and rejection flag, using a model trained on the labelled documents."""
    docs = _load_documents(spark, data_dir).select("doc_id", "text")
    return train_severity_model(spark, docs, data_dir).score(docs).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with source weights cycling 5, 2, 1."""
    mix_plan = plan_mix(
        _load_documents(spark, data_dir), SOURCE_WEIGHTS, carry=["doc_id", "source"]
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def article_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_articles(Warehouse(spark, data_dir).table("pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context limit."""
    counts = count_tokens(
        _load_documents(spark, data_dir), resolve_tokenizer_path("word_bpe_49k.json")
    )
    with small_batches(spark):
        return checkpoint(
            counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)
        )


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = _load_documents(spark, data_dir).select("doc_id", "text")
    metrics = {
        name: col(name)
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    }
    base_failed = TOO_SHORT.rejects(metrics) | REPEATED_PHRASES.rejects(metrics)
    evaluated = apply_cascade(
        docs, plan_cascade(docs, report=list(metrics)), list(metrics)
    )
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and the restored text."""
    fim = FillInMiddle()
    return fim.transform(
        _load_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(fim.restore(col("output"), col("form")), 256).alias("restored_sha256"),
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram importance weight against the benchmark, and its rank if in the 10% sample."""
    docs = _load_documents(spark, data_dir)
    benchmark = Warehouse(spark, data_dir).table("benchmark")
    weights = ImportanceModel.fit(docs, benchmark, with_pairs=False).weigh(docs)
    return sample_by_weight(weights).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the PII spans in each document, with per-kind counts and a digest of the strict-format (base) spans."""
    docs = _load_documents(spark, data_dir).select("doc_id", "text")
    detections = fit_detector(generate_synthetic_examples(docs)).detect(docs)
    base_spans = F.filter("spans", lambda span: span["base"])
    counts = [
        (size(base_spans) - size(array_remove(base_spans["kind"], kind))).cast("long")
        for kind in BASE_KINDS
    ]
    return detections.select(
        "doc_id",
        *(count.alias(f"n_{kind}") for kind, count in zip(BASE_KINDS, counts)),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def train_severity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> SeverityModel:
    """Fit the toxicity model on ``docs`` using the ``grade`` column of the ``labels`` table, or ``toxic`` if absent."""
    labels = Warehouse(spark, data_dir).table("labels")
    return SeverityModel.fit(
        docs, labels, "grade" if "grade" in labels.columns else "toxic"
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into padded sequences of 16-bit token ids, each with a list of the pieces it contains."""
    return assemble_sequences(
        pack_pieces(_tokenize_documents(docs, id_bytes=2), SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents and return one row per piece, with a checksum in place of its token ids.

    This avoids storing or shuffling the token ids. If packing splits any pieces, their documents are tokenized again.
    """
    metadata = {
        "ids_crc32": crc32("ids"),
        "whole": struct("start", "length"),
        "digest": xxhash64("ids"),
    }
    packed = pack_pieces(
        _tokenize_documents(docs).withColumns(metadata).drop("ids"), SEQUENCE_TOKENS
    )
    packed, n_split_parts = checkpoint_with_metric(
        packed, "count_if(length < whole.length)"
    )
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    if not n_split_parts:
        return packed.select(*columns)
    split_parts = packed.where("length < whole.length")
    split_doc_ids = prepare_join_table(
        split_parts.select(col("doc_id").alias("owner")).distinct()
    )
    retokenized = _tokenize_documents(
        docs.select("doc_id", "text").join(
            split_doc_ids, expr("doc_id <=> owner"), "left_semi"
        )
    )
    sources = retokenized.groupBy(metadata["digest"].alias("digest")).agg(
        first(struct("ids", "length")).alias("source")
    )
    part_ids = slice_ids(
        col("source"), col("start") - col("whole.start"), col("length")
    )
    checksummed = lookup_join(split_parts, sources, "digest").withColumn(
        "ids_crc32", crc32(part_ids)
    )
    return (
        packed.where("length = whole.length")
        .select(*columns)
        .union(checksummed.select(*columns))
    )


def _tokenize_documents(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    return tokenize_to_pieces(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        SEQUENCE_TOKENS,
        id_bytes=id_bytes,
    )


def _format_spans(spans: Column) -> Column:
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("documents")
