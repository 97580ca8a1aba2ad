import hashlib
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sequence, transform

from slotcast.llm.boundary_index import (
    build_boundary_index,
    index_texts,
    offset_at,
    token_count,
)
from slotcast.llm.fill_in_middle import FillInMiddle
from slotcast.llm.queries import fill_in_middle
from slotcast.storage import write_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    count_rows,
    with_clashing_columns,
)
from tests.support import physical_plan, read_pandas

RESULT_COLUMNS = (
    "doc_id",
    "n_tokens",
    "form",
    "prefix_chars",
    "middle_chars",
    "output",
)
EDGE_CASE_TEXTS = [
    "a <P> b",
    "<M",
    "x <S",
    "> <",
    "é😀 \n",
    " lead",
    "<<S P>> M>",
    "a " * 300 + "b" * 5000 + " c" * 300,
]


def tokenize(text):
    return re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_fill_in_middle(doc_id, text, seed=42, percent=50):
    text = text or ""
    tokens = tokenize(text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}")
    first_hash, second_hash, sample_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= percent:
        return doc_id, len(tokens), "plain", None, None, text
    start, end = sorted(
        split_hash % (len(tokens) + 1) for split_hash in (first_hash, second_hash)
    )
    prefix, middle, suffix = map(
        "".join, (tokens[:start], tokens[start:end], tokens[end:])
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if form_hash % 100 < 80
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return doc_id, len(tokens), form, len(prefix), len(middle), f"{context}<M>{middle}"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*" \n\vaé😀\x1c\xa0", "b" * 300, " a" * 40])).map(
            "".join
        ),
        min_size=1,
    ),
    st.sampled_from([0, 3, 127]),
)
def test_segments_respect_error_bound_and_residuals_recover_exact_offsets(
    texts, error_bound
):
    indexes = index_texts(
        pa.array(["skipped", *texts]).cast(pa.binary())[1:], error_bound
    ).to_pylist()
    for text, index in zip(texts, indexes, strict=True):
        offsets = np.array([0, *accumulate(map(len, tokenize(text)))])
        interpolated = np.interp(range(len(offsets)), index["ranks"], index["offsets"])
        assert (offsets - np.floor(interpolated + 1e-9)).tolist() == index["residuals"]
        assert max(map(abs, index["residuals"])) <= error_bound


def test_prose_needs_few_segments():
    [index] = index_texts(pa.array([generate_text(1, 100_000).encode()])).to_pylist()
    assert len(index["residuals"]) == 100_001 and len(index["ranks"]) < 100


def test_offset_lookup_is_exact_for_every_rank(spark):
    texts = [*EDGE_CASE_TEXTS, "", generate_text(1, 2000)]
    indexed = documents(spark, enumerate(texts)).withColumn(
        "index", build_boundary_index(error_bound=5)
    )
    ranks = sequence(lit(0), token_count(col("index")))
    actual = dict(
        indexed.select(
            "doc_id", transform(ranks, lambda rank: offset_at(col("index"), rank))
        ).collect()
    )
    assert actual == {
        doc_id: [0, *accumulate(map(len, tokenize(text)))]
        for doc_id, text in enumerate(texts)
    }


def test_edge_case_rows_match_reference_and_round_trip(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS * 12)]
    docs = with_clashing_columns(documents(spark, rows))
    fim = FillInMiddle(percent=100)
    result = fim.transform(docs).withColumn(
        "restored", fim.restore(col("output"), col("form"))
    )
    actual = count_rows(result, *RESULT_COLUMNS, "restored", "text", "index", "start")
    assert actual == Counter(
        (
            *reference_fill_in_middle(*row, percent=100),
            row[1] or "",
            row[1],
            "mine",
            "mine",
        )
        for row in rows
    )
    assert {row[2] for row in actual} == {"plain", "psm", "spm"} and 0 in {
        row[4] for row in actual
    }
    assert fim.transform(documents(spark, [])).collect() == []


def test_stored_index_is_reused_with_new_seed_without_python_udfs(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(40)]
    stored = write_table(
        documents(spark, rows).withColumn("index", build_boundary_index()),
        str(tmp_path / "indexed"),
    )
    result = FillInMiddle(seed=7).transform(stored, col("index"))
    assert count_rows(result, *RESULT_COLUMNS) == Counter(
        reference_fill_in_middle(*row, seed=7) for row in rows
    )
    assert "Python" not in physical_plan(result)


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("##", "a", "b"), ("ab", "bc", "d"), ("", "a", "b")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinels"):
        FillInMiddle(sentinels=sentinels)


def test_sample_corpus_matches_reference_in_single_pass(spark, data_dir):
    expected = Counter()
    for row in read_pandas(data_dir, "documents").itertuples():
        *split_fields, output = reference_fill_in_middle(row.doc_id, row.text)
        expected[(*split_fields, sha256(output), sha256(row.text))] += 1
    result = fill_in_middle(spark, data_dir)
    assert count_rows(result, *result.columns) == expected
    assert (
        "Exchange" not in physical_plan(result)
        and physical_plan(result).count("by_block(") == 1
    )
