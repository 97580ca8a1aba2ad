"""Tests for parsing quoted CSV records. All files are synthetic, and some are deliberately malformed."""

import csv
import gzip
import io
import random
from collections import Counter

import pandas as pd
import pytest

from slotcast import cli
from slotcast.sources import csv_records
from slotcast.sources.csv_records import split_cells_sql, read_records
from slotcast.sources.headered_csv import scan_csv
from slotcast.sources.tables import Warehouse, read_table
from tests.support import physical_plan, settings_changed, to_pandas

RAGGED_CSV = (
    'ID,layout_id,battery_mean,note\n1,1,7,"a,b"\n2,1,7,5,6\n3,1\n4,x,y,"two\nlines",\n'
)


def _override_split_size(spark, n_bytes: int):
    configs = {"maxPartitionBytes": n_bytes, "openCostInBytes": 1, "maxPartitionNum": 8}
    return settings_changed(
        spark,
        {f"spark.sql.files.{name}": str(value) for name, value in configs.items()},
    )


def _generate_random_csv(rng: random.Random) -> str:
    """Generate random CSV text that may contain stray quotes but never an unterminated quoted field."""
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "a",
        "é ",
        "\\",
        "1,2\n" * 30,
        "x" * 90,
    ]
    text = "".join(rng.choices(tokens, k=rng.randrange(200)))
    has_open_quote = list(csv.reader(io.StringIO(f"{text}\nend", newline="")))[-1] != [
        "end"
    ]
    return text + '"' * has_open_quote


@pytest.mark.parametrize("split_bytes", [61, 10**6])
def test_records_match_csv_reader_for_any_split_size(
    spark, tmp_path, as_if_large, split_bytes
):
    rng, expected = random.Random(split_bytes), {}
    for name in (f"{i}.csv" for i in range(25)):
        text = _generate_random_csv(rng)
        (tmp_path / name).write_bytes(text.encode())
        expected[name] = list(filter(None, csv.reader(io.StringIO(text, newline=""))))
    with _override_split_size(spark, split_bytes):
        records_df = read_records(spark, str(tmp_path))
    actual = {name: [] for name in expected}
    for file, _, fields in sorted(
        records_df.selectExpr("file", "place", split_cells_sql("text")).collect()
    ):
        actual[file.rpartition("/")[2]].append(fields)
    assert actual == expected


def test_large_multiline_file_matches_pandas_and_is_read_in_parallel(spark, tmp_path):
    notes = [
        None,
        "plain",
        'a "b", c',
        "see\n1,2,3\r\n\nend",
        " \n",
        '"\n"',
        "0,0\n" * 3000,
    ]
    source = pd.DataFrame(
        {
            "ID": range(700),
            "two\nlines": notes * 100,
            "battery_mean": [n / 7 for n in range(700)],
        }
    )
    source.to_csv(
        tmp_path / "slots.csv", index=False, lineterminator="\r\n", encoding="utf-8-sig"
    )
    with _override_split_size(spark, 5000):
        df = read_table(spark, f"{tmp_path}/slots.csv")
    expected = pd.read_csv(
        tmp_path / "slots.csv", index_col="ID", float_precision="round_trip"
    ).rename_axis("id")
    pd.testing.assert_frame_equal(
        to_pandas(df, "id").fillna("gap"), expected.fillna("gap"), check_exact=True
    )
    assert df.selectExpr("spark_partition_id()").distinct().count() >= 8


def test_single_line_records_are_not_materialized_or_shuffled(spark, tmp_path):
    (tmp_path / "slots.csv").mkdir()
    (tmp_path / "slots.csv" / "part.csv.gz").write_bytes(
        gzip.compress(b'ID,note\n1,"a ""b"", c"\n2,5" disk\n')
    )
    df = read_table(spark, f"{tmp_path}/slots.csv")
    assert not any(
        node in physical_plan(df) for node in ("Exchange hash", "Python", "Union")
    )
    assert "FileScan text" in physical_plan(df) and df.collect() == [
        (1, 'a "b", c'),
        (2, '5" disk'),
    ]


def test_multi_megabyte_field_is_not_truncated(spark, tmp_path):
    note = 'a "b",\n' * 100_000 + 'a "b",' * 300_000
    pd.DataFrame({"ID": [1], "note": [note]}).to_csv(
        tmp_path / "slots.csv", index=False
    )
    assert read_table(spark, f"{tmp_path}/slots.csv").collect() == [(1, note)]


def test_ragged_records_are_counted_and_not_truncated(spark, tmp_path, caplog):
    (tmp_path / "train.csv").write_text(
        RAGGED_CSV + "\n  \n" + RAGGED_CSV.partition("\n")[0]
    )
    scan = scan_csv(spark, f"{tmp_path}/train.csv")
    assert scan.counts == {"ok": 1, "short": 1, "long": 2, "repeated_headers": 1}
    assert "1 short records and 1 repeated headers" in caplog.text
    assert sorted(scan.records.select("values.*", "n_cells", "status").collect()) == [
        (1, 1, 7, "a,b", 4, "ok"),
        (2, None, None, None, 5, "long"),
        (3, 1, None, None, 2, "short"),
        (4, None, None, None, 5, "long"),
    ]


def test_records_with_extra_fields_fail_the_job_unless_quarantined(spark, tmp_path):
    (tmp_path / "train.csv").write_text(RAGGED_CSV)
    with pytest.raises(
        ValueError, match="2 long records, with more cells than their header"
    ):
        cli.main(f"forecast v1 --data {tmp_path} --output {tmp_path}/run".split())
    assert sorted(
        Warehouse(spark, tmp_path, f"{tmp_path}/aside").train.select("id").collect()
    ) == [(1,), (3,)]
    assert Counter(pd.read_parquet(tmp_path / "aside/train_slots").text) == {
        "2,1,7,5,6": 1,
        '4,x,y,"two\nlines",': 1,
    }


def test_unnamed_and_duplicate_columns_get_unique_names(spark, tmp_path):
    (tmp_path / "slots.csv").write_text(",a.b,A.b,status\n0,1,true,x\n")
    df = read_table(spark, f"{tmp_path}/slots.csv")
    assert df.first().asDict() == {"_c0": 0, "a.b": 1, "A.b2": True, "status": "x"}


@pytest.mark.parametrize(
    ("body", "complaint"),
    [
        ('ID,note\n1,"open\n2,b\n', "ends inside a quoted cell"),
        ("\n\n", "no header"),
        ("ID\r1\r2\r", "no header"),
    ],
)
def test_malformed_files_raise_descriptive_errors(spark, tmp_path, body, complaint):
    (tmp_path / "slots.csv").write_bytes(body.encode())
    with pytest.raises(ValueError, match=complaint):
        read_table(spark, f"{tmp_path}/slots.csv")


def test_oversized_quoted_record_is_rejected_before_its_lines_are_merged(
    spark, tmp_path
):
    (tmp_path / "slots.csv").write_text('ID,note\n1,"open\n' + "2,b\n" * 100 + '3,"\n')
    with pytest.raises(ValueError, match="joins 412 bytes"):
        read_records(spark, f"{tmp_path}/slots.csv", longest=400)


def test_regex_parsing_starts_at_the_first_field_containing_a_quote(spark, monkeypatch):
    def parse_fields() -> list[list[str]]:
        return [
            row[0]
            for row in records_df.selectExpr(
                csv_records.split_cells_sql("text")
            ).collect()
        ]

    texts = ['ü,,"a,""b""",c', '"a",b', ',""', 'a,5" pipe,', "a,b"]
    records_df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert parse_fields() == [
        ["ü", "", 'a,"b"', "c"],
        ["a", "b"],
        ["", ""],
        ["a", '5" pipe', ""],
        ["a", "b"],
    ]
    monkeypatch.setattr(csv_records, "_quoted_cells", lambda text: f"array({text})")
    assert [fields[-1] for fields in parse_fields()[:4]] == [
        '"a,""b""",c',
        '"a",b',
        '""',
        '5" pipe,',
    ]
