"""Write web pages to WARC archives with payload deduplication, and read them back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    create_map,
    length,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
)

from slotcast.llm.rows import let, row_key, filter_kept_rows, text_or_empty
from slotcast.llm.warc_records import HTTP_RESPONSE
from slotcast.llm.warc_source import read_warc, write_warc
from slotcast.operators.lookup import salted_join
from slotcast.storage import checkpoint

_PAGE_ID_HEADER = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32hex alphabet that ``conv`` outputs, and the standard RFC 4648 base32 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_dedup_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per row, with the UTF-8 encoded ``html`` as its payload and ``date`` as its capture time.

    Identical payloads of at least ``min_dedup_bytes`` are deduplicated: the row with the smallest ``page_id`` becomes
    the response record and the others become revisit records that refer to it. Smaller payloads are always written
    as responses. Null html becomes an empty payload, a null url or id omits the corresponding header, and null ids
    sort last. Duplicate rows are deduplicated the same way, leaving one response. Other columns are ignored.

    Revisits are identified from digests alone, so payloads are not shuffled as long as there are few duplicates.
    """
    payload = text_or_empty("html").cast("binary")
    key = row_key("page_id", "url", "html")
    pages = pages.select("page_id", "url", "html")
    eligible_pages = pages.where(length(payload) >= min_dedup_bytes)
    captures = checkpoint(
        eligible_pages.select(
            "page_id",
            "url",
            struct(
                key.alias("key"), monotonically_increasing_id().alias("serial")
            ).alias("capture"),
            unhex(sha2(payload, 256)).alias("content"),
            F.sha1(payload).alias("sha1"),
        )
    )
    duplicate_groups = captures.groupBy("content").agg(
        F.min("capture").alias("original"), count("*").alias("count")
    )
    duplicate_groups = checkpoint(duplicate_groups.where("count > 1"))
    duplicates = checkpoint(
        salted_join(
            captures,
            duplicate_groups.drop("count"),
            ["content"],
            counts=duplicate_groups,
        )
    )
    keep_flags = duplicates.select(
        "capture.key", (col("capture") == col("original")).alias("kept")
    )

    def build_responses(df: DataFrame, record_key: Column) -> DataFrame:
        return df.select(
            *_warc_record_columns("response", record_key, F.sha1(payload), date),
            payload.alias("payload"),
        )

    revisits = duplicates.where("capture <> original").select(
        *_warc_record_columns("revisit", col("capture"), col("sha1"), date),
        _record_id(col("original.key"), col("sha1"), date).alias("refers_to"),
    )
    records = build_responses(
        filter_kept_rows(eligible_pages, keep_flags, key), key
    ).unionByName(revisits, allowMissingColumns=True)
    if min_dedup_bytes:
        small_pages = pages.where(length(payload) < min_dedup_bytes)
        small_pages = small_pages.withColumn("serial", monotonically_increasing_id())
        records = records.unionByName(
            build_responses(small_pages, struct(key, "serial")),
            allowMissingColumns=True,
        )
    write_warc(records, folder)


def read_pages(spark: SparkSession, folder: str, **measures: Column) -> DataFrame:
    """Return ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's page id) and ``payload`` per record.

    A revisit resolves to the payload of the response it refers to, or null if that response is not in the folder.
    ``measures`` are optional named expressions over the ``payload`` column. If given, they are computed before any
    shuffle and returned instead of the payload.
    """
    measures = measures or {"payload": col("payload")}
    page_id = col("headers")[_PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id")
    common_fields = ["record_type", "headers", "target_uri"]
    metadata_cols = [page_id, col("target_uri").alias("url"), "record_type"]

    responses = read_warc(
        spark,
        folder,
        [*common_fields, "record_id", "payload"],
        where="record_type = 'response'",
    )
    responses = checkpoint(
        responses.select(
            *metadata_cols,
            "record_id",
            *(expr.alias(name) for name, expr in measures.items()),
        )
    )
    revisits = read_warc(
        spark, folder, [*common_fields, "refers_to"], where="record_type = 'revisit'"
    )
    revisits = checkpoint(
        revisits.select(*metadata_cols, col("refers_to").alias("record_id"))
    )

    originals = responses.select(
        "record_id", col("page_id").alias("refers_to"), *measures
    )
    resolved = salted_join(revisits, originals, ["record_id"], "left")
    return resolved.unionByName(responses, allowMissingColumns=True).drop("record_id")


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a 40-character hexadecimal SHA-1 digest to base32, 40 bits at a time."""

    def encode_base32(hex_digest: Column) -> Column:
        chunks = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return translate(concat(*chunks), _BASE32HEX_DIGITS, _BASE32_DIGITS)

    return let(sha1, encode_base32)


def _warc_record_columns(
    record_type: str, record_key: Column, sha1: Column, date: str
) -> list[Column]:
    profile = lit(_REVISIT_PROFILE if record_type == "revisit" else None)
    headers = create_map(
        lit(_PAGE_ID_HEADER),
        col("page_id").cast("string"),
        lit("WARC-Profile"),
        profile,
    )
    return [
        lit(record_type).alias("record_type"),
        _record_id(record_key, sha1, date).alias("record_id"),
        lit(date).alias("date"),
        col("url").alias("target_uri"),
        concat(lit("sha1:"), sha1_to_base32(sha1)).alias("payload_digest"),
        lit(HTTP_RESPONSE).alias("content_type"),
        headers.alias("headers"),
        lit(200).alias("http_status"),
        lit("text/html; charset=utf-8").alias("media_type"),
    ]


def _record_id(record_key: Column, sha1: Column, date: str) -> Column:
    """Build a deterministic name-based UUID, so that a revisit can reference its response without a lookup."""
    hex_digest = md5(concat(to_json(record_key), sha1, lit(date)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
