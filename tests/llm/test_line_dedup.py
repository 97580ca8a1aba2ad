import random

import pytest

from slotcast.llm.line_dedup import remove_repeated_lines
from slotcast.llm.queries import line_dedup
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    count_rows,
    with_clashing_columns,
    words,
)
from tests.support import physical_plan, read_pandas


def reference_line_dedup(rows, window=3):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank = [line_no for line_no, line in enumerate(lines) if words(line)]
        duplicate_positions = set()
        for start in range(len(non_blank) - window + 1):
            window_lines = tuple(
                lines[line_no] for line_no in non_blank[start : start + window]
            )
            if window_lines in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(window_lines)
        removed = {non_blank[pos] for pos in duplicate_positions}
        removed.update(
            *(
                range(non_blank[pos], non_blank[pos + 1])
                for pos in duplicate_positions
                if pos + 1 in duplicate_positions
            )
        )
        cleaned[doc_id] = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
    return cleaned


def test_removes_later_occurrences_and_merges_overlapping_windows(spark):
    rows = [
        (2, "x\na\nb\n\nc\nd\ny\nb\nc"),
        (1, "a\nb\nc\nd"),
        (3, "p\nq\nr\np\nq\nr\nz\na\nb\nc"),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_lines(documents(spark, rows)).collect()
    }
    assert [result[doc_id].text for doc_id in (1, 2, 3)] == [
        "a\nb\nc\nd",
        "x\ny\nb\nc",
        "p\nq\nr\nz",
    ]
    assert [list(map(tuple, result[doc_id].removed_spans)) for doc_id in (1, 2, 3)] == [
        [],
        [(1, 5)],
        [(3, 5), (7, 9)],
    ]
    assert (result[2].n_lines, result[2].n_removed_lines) == (9, 5)


@pytest.mark.parametrize("window", [1, 3])
def test_random_lines_match_reference(spark, window):
    rng = random.Random(window)
    lines = ["a", "b", "c", "d", "e", "f", "a ", "", " "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(60)
    ]
    rows.append((60, "\n".join(f"line {line_no % 9000}" for line_no in range(20_000))))
    result = remove_repeated_lines(documents(spark, rows), window)
    assert dict(result.select("doc_id", "text").collect()) == reference_line_dedup(
        rows, window
    )


def test_sample_corpus_matches_reference_without_python_udfs(spark, data_dir):
    rows = read_pandas(data_dir, "documents")[["doc_id", "text"]].values.tolist()
    result = line_dedup(spark, data_dir)
    assert (
        dict(result.select("doc_id", "text").collect())
        == reference_line_dedup(rows)
        != dict(rows)
    )
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )


def test_edge_case_rows_and_clashing_columns_pass_through(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result = remove_repeated_lines(docs)
    assert count_rows(result, "doc_id", "text", "row", "lines") == count_rows(
        docs, "doc_id", "text", "row", "lines"
    )
    assert count_rows(result.where("doc_id IN (901, 902, 904)"), "n_lines") == {
        (0,): 2,
        (1,): 1,
    }


def test_duplicate_rows_get_same_output_and_null_id_sorts_last(spark):
    rows = [(7, "a\nb\nc"), (7, "a\nb\nc"), (None, "a\nb\nc\nd")]
    result = remove_repeated_lines(documents(spark, rows))
    assert count_rows(result, "doc_id", "text") == {(7, "a\nb\nc"): 2, (None, "d"): 1}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
