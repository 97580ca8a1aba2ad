import base64
import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from slotcast.llm import warc_records
from slotcast.llm.page_archive import archive_pages, read_pages
from slotcast.llm.queries import warc_round_trip
from slotcast.llm.warc_source import WarcReader, WarcWriter, read_warc
from tests.llm.corpus import documents, generate_text, count_rows, with_clashing_columns
from tests.support import physical_plan, read_pandas

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_type, block, *headers):
    header_text = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type: {record_type}",
            *headers,
            f"Content-Length: {len(block)}",
            "",
            "",
        ]
    )
    return header_text.encode() + block + b"\r\n\r\n"


# A synthetic crawl that mimics the output of a third-party WARC writer.
HTTP_RESPONSE_HEADER = "Content-Type: application/http; msgtype=response"
GZIPPED_BODY = gzip.compress("café".encode("latin-1"))
WARC_RECORDS = [
    make_warc_record("warcinfo", b"software: none\r\n"),
    make_warc_record(
        "response",
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nTransfer-Encoding: chunked\r\n"
        b"Content-Encoding: gzip\r\n\r\n5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n"
        % (GZIPPED_BODY[:5], len(GZIPPED_BODY) - 5, GZIPPED_BODY[5:]),
        HTTP_RESPONSE_HEADER,
        "WARC-Target-URI:\r\n http://a.example.com/",
    ),
    make_warc_record(
        "response",
        b"HTTP/1.1 404 Gone\r\n\r\nWARC/1.0\r\n",
        HTTP_RESPONSE_HEADER,
        "WARC-Target-URI: http://b.example.com/",
    ),
    make_warc_record("resource", b"", "WARC-Target-URI: file:///empty"),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_without_spark(path, schema, filters=()):
    reader = WarcReader(str(path), StructType.fromDDL(schema))
    assert list(reader.pushFilters(list(filters))) == []
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.fixture(params=["crawl.warc", "crawl.warc.gz"])
def crawl(request, tmp_path, spark):
    path = tmp_path / request.param
    path.write_bytes(
        b"".join(
            map(gzip.compress, WARC_RECORDS) if path.suffix == ".gz" else WARC_RECORDS
        )
    )
    return path


def test_parses_third_party_archive_and_decodes_payloads(crawl):
    rows = read_without_spark(
        crawl, "record_type string, target_uri string, http_status int, text string"
    )
    assert [tuple(row.values()) for row in rows] == [
        ("warcinfo", None, None, "software: none\r\n"),
        ("response", "http://a.example.com/", 200, "café"),
        ("response", "http://b.example.com/", 404, "WARC/1.0\r\n"),
        ("resource", "file:///empty", None, ""),
    ]


def test_column_pruning_and_filter_pushdown_skip_payload_decoding(crawl, monkeypatch):
    decoded = []
    monkeypatch.setattr(
        warc_records, "_decoded", lambda body, http: decoded.append(body) or body
    )
    assert len(read_without_spark(crawl, "record_type string")) == 4
    filters = [
        datasource.EqualTo(("record_type",), "response"),
        datasource.GreaterThan(("http_status",), 399),
    ]
    assert len(read_without_spark(crawl, "payload binary", filters)) == 1
    assert decoded == [b"WARC/1.0\r\n"]


@pytest.mark.parametrize("schema", ["record_type string", "payload binary"])
def test_truncated_file_raises_error_with_file_name(crawl, schema):
    # Deliberately truncate the file mid-record.
    crawl.write_bytes(
        gzip.compress(WARC_RECORDS[1])[:-30]
        if crawl.suffix == ".gz"
        else WARC_RECORDS[1][:-10]
    )
    with pytest.raises(ValueError, match=f"cannot read .*{crawl.name}"):
        read_without_spark(crawl, schema)


def test_predicate_pushdown_matches_spark_semantics(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(WARC_RECORDS))
    columns = ["record_type", "target_uri", "http_status", "content_length"]
    unfiltered_df = read_warc(spark, str(tmp_path), columns)
    for condition in (
        "record_type IN ('response', 'warcinfo') AND NOT startswith(target_uri, 'http://a')",
        "NOT http_status <=> 200 AND content_length > 0",
    ):
        pushdown_df = read_warc(spark, str(tmp_path), columns, condition)
        assert "PushedFilters: []" not in physical_plan(pushdown_df)
        assert (
            count_rows(pushdown_df, *columns)
            == count_rows(unfiltered_df.where(condition), *columns)
            != {}
        )
    assert unfiltered_df.count() == 4


def test_files_roll_over_and_only_committed_attempts_are_read(spark, tmp_path):
    writer = WarcWriter(str(tmp_path), compress=False, file_bytes=1000)
    batch = pa.record_batch(
        {"record_type": ["resource"] * 12, "payload": [b"x" * 500] * 12}
    )
    _ = writer.write(iter([batch]))
    retry_message = writer.write(iter([batch]))
    writer.commit([retry_message, None])
    reader = WarcReader(
        str(tmp_path), StructType.fromDDL("payload binary"), min_partitions=3
    )
    assert [len(partition.paths) for partition in reader.partitions()] == [2, 2, 2]
    assert len(read_without_spark(tmp_path, "payload binary")) == 12


@pytest.mark.parametrize(
    ("least_shared_bytes", "size"), [(0, "small"), (5, "as_if_large")]
)
def test_round_trip_preserves_edge_case_and_duplicate_pages(
    spark, tmp_path, request, least_shared_bytes, size
):
    if size == "as_if_large":
        request.getfixturevalue(size)
    page = "<p>漢字\r\n\r\nWARC/1.1\r\n</p>"
    long_page = generate_text(1, 200_000)
    responses = [
        (1, None, None),
        (3, "http://a.example.com/é", page),
        (4, "u", long_page),
        (None, None, "nameless"),
    ]
    revisits = [
        (3, "http://a.example.com/é", page),
        (None, "n", page),
        *((10 + n, f"u{n}", page) for n in range(300)),
    ]
    empty_row = (2, "", "")
    pages = with_clashing_columns(
        documents(spark, [*revisits, *responses, empty_row], PAGE_SCHEMA)
    )
    archive_pages(pages, str(tmp_path), least_shared_bytes)

    expected = [(*row, "response", None) for row in responses] + [
        (*row, "revisit", 3) for row in revisits
    ]
    expected.append(
        (*empty_row, "response", None)
        if least_shared_bytes
        else (*empty_row, "revisit", 1)
    )
    actual = count_rows(
        read_pages(spark, str(tmp_path)),
        "page_id",
        "url",
        "payload",
        "record_type",
        "refers_to",
    )
    assert actual == Counter(
        (page_id, url, (html or "").encode(), *rest)
        for page_id, url, html, *rest in expected
    )

    records = read_without_spark(
        tmp_path,
        "record_type string, record_id string, payload_digest string, payload binary",
    )
    assert len({row["record_id"] for row in records}) == len(expected)
    assert Counter(row["payload_digest"] for row in records) == Counter(
        f"sha1:{digest(row[2])}" for row in expected
    )
    assert not any(row["payload"] for row in records if row["record_type"] == "revisit")


def test_url_is_escaped_to_prevent_header_injection():
    # A synthetic CRLF injection attempt.
    serialised = warc_records.serialise(
        {"record_type": "response", "target_uri": "x\r\nWARC-Type: revisit"}
    )
    assert b"WARC-Target-URI: x%0D%0AWARC-Type: revisit\r\n" in serialised


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(documents(spark, [], PAGE_SCHEMA), f"{tmp_path}/new")
    assert read_pages(spark, f"{tmp_path}/new").collect() == []


def test_sample_pages_round_trip_with_matching_digests(spark, data_dir):
    pages = read_pandas(data_dir, "pages").itertuples()
    expected = [
        (page.page_id, len(page.html.encode()), digest(page.html), "response", None)
        for page in pages
    ]
    assert sorted(warc_round_trip(spark, data_dir).collect()) == sorted(expected)


def test_aborted_write_removes_only_its_own_files(tmp_path):
    writer = WarcWriter(str(tmp_path), True, 2**20)
    batch = pa.record_batch({"record_type": ["resource"], "payload": [b"x"]})
    writer.commit([writer.write(iter([batch]))])
    committed_files = set(tmp_path.iterdir())
    writer.abort([writer.write(iter([batch])), None])
    assert set(tmp_path.iterdir()) == committed_files and len(committed_files) == 1
