import hashlib
import re
from collections import Counter, defaultdict

import pytest

from slotcast.llm import queries, queries_sql
from slotcast.llm.exact_dedup import drop_exact_duplicates, find_copies
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    generate_text,
    count_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_pandas, run_sql, settings_changed

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "digest")


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            min(ids, key=id_order),
            len(ids),
            rank == 0,
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids, key=id_order))
    )


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = [
        "a b",
        "a \t\n b",
        "a\x0bb",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
        "ab",
        "x" * 100 + "1",
        "x" * 100 + "2",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = find_copies(with_clashing_columns(documents(spark, rows)))
    assert count_rows(result, *COLUMNS) == reference_exact_dedup(rows)
    assert count_rows(result.where("keep_id = 0"), "doc_id").keys() == {
        (0,),
        (1,),
        (2,),
    }


@pytest.mark.parametrize("batch_rows", ["1", "7", "10000"])
def test_duplicate_groups_are_merged_across_partitions_and_batches(spark, batch_rows):
    rows = [
        (doc_id, generate_text(0 if doc_id % 3 else doc_id % 50, 20))
        for doc_id in range(600)
    ] + [(1, generate_text(0, 20))] * 3
    conf_overrides = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with settings_changed(spark, conf_overrides):
        result = find_copies(documents(spark, rows))
        assert count_rows(result, *COLUMNS) == reference_exact_dedup(rows)
        assert (
            max(
                count_rows(
                    result.selectExpr("spark_partition_id() AS task"), "task"
                ).values()
            )
            < 100
        )


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert count_rows(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id in [901, 903, 904, 905, 906, 907, 908, 908, None, -5]
    )
    assert count_rows(deduplicated, "kept", "KEY").keys() == {("mine", "mine")}


def test_empty_input_returns_no_rows(spark):
    assert (
        find_copies(documents(spark, [])).collect()
        == drop_exact_duplicates(documents(spark, [])).collect()
        == []
    )


def test_query_matches_sql_and_python_references(spark, data_dir):
    result = queries.exact_dedup(spark, data_dir)
    assert_same_rows(result, run_sql(queries_sql.EXACT_DEDUP, data_dir))
    expected = reference_exact_dedup(
        read_pandas(data_dir, "documents")[["doc_id", "text"]].values
    )
    assert count_rows(result, *result.columns) == Counter(
        (*row, digest.hex()) for *row, digest in expected
    )
