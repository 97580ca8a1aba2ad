import random
from collections import Counter

import numpy as np
import pytest

from slotcast.llm.mixing import fixed_weights, apply_mix, plan_mix, cyclic_weights
from slotcast.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    count_rows,
    with_clashing_columns,
    words,
)
from tests.support import physical_plan, read_pandas, settings_changed, to_pandas

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = cyclic_weights([5, 2, 1])


def reference_mixing_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan_rows, rows, tolerance):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = reference_mixing_targets(sizes)
    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.copies <= 3 and abs(row.copies - row.rate) < 1
        sampled_sizes[row.source] += row.copies * row.size
    assert dict(sampled_sizes) == pytest.approx(targets, rel=tolerance)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = (
        ["hot"] * 400
        + ["B"] * 4
        + ["a"] * 60
        + ["é"] * 40
        + ["😀"] * 50
        + ["\uffff"] * 50
        + [None] * 60
    )
    random_rows = [
        (doc_id, generate_text(doc_id, rng.randrange(1, 120)), source)
        for doc_id, source in enumerate(sources)
    ]
    return (
        random_rows
        + [(2000, generate_text(0, 30), "tied")] * 200
        + [(2001, "", "wordless"), (2002, None, "")]
    )


def test_exponentially_tilted_rates_meet_capped_targets(spark, rows):
    clashing_columns = (
        f"'mine' AS {name}"
        for name in ("size", "source_size", "target", "rate", "copies")
    )
    plan_df = plan_mix(
        documents(spark, rows, SCHEMA).selectExpr("*", *clashing_columns), WEIGHTS
    )
    assert_meets_targets(plan_df.collect(), rows, tolerance=0.01)
    plan_pdf = to_pandas(plan_df.where("size > 0"))
    assert (plan_pdf[plan_pdf.source == "B"].copies == 3).all()
    for _, group in plan_pdf.groupby("source", dropna=False):
        assert group.rate @ group["size"] == pytest.approx(
            group.target.iloc[0], rel=1e-6
        )
        uncapped = group[group.rate < 3]
        assert (
            uncapped.empty or np.ptp(np.log(uncapped.rate) / uncapped["size"]) < 1e-12
        )


def test_mix_is_deterministic_across_partitionings(spark, rows):
    expected = count_rows(apply_mix(documents(spark, rows, SCHEMA), WEIGHTS), "doc_id")
    with settings_changed(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert (
            count_rows(
                apply_mix(documents(spark, rows[::-1], SCHEMA).repartition(5), WEIGHTS),
                "doc_id",
            )
            == expected
        )


def test_upsamples_edge_case_rows_unchanged_and_drops_unweighted_sources(spark):
    docs = with_clashing_columns(
        documents(
            spark,
            [(*row, None) for row in EDGE_CASE_ROWS] + [(1, "a b", "out")],
            SCHEMA,
        )
    )
    mixed = apply_mix(docs, fixed_weights({None: 1}), budget=5, max_copies=2)
    input_counts = count_rows(
        docs.where("source IS NULL"), "doc_id", "text", "size", "copies", "original"
    )
    non_blank_counts = Counter(
        {row: n for row, n in input_counts.items() if words(row[1])}
    )
    assert mixed.dtypes == docs.dtypes
    assert (
        count_rows(mixed, "doc_id", "text", "size", "copies", "original")
        == input_counts + non_blank_counts
    )


def test_empty_input_returns_no_rows_and_negative_weights_are_rejected(spark):
    assert plan_mix(documents(spark, [], SCHEMA), WEIGHTS).collect() == []
    with pytest.raises(ValueError, match="weight of 0 or more"):
        plan_mix(documents(spark, [(1, "a", "s")], SCHEMA), fixed_weights({"s": -1}))


def test_sample_corpus_meets_targets_without_python_udfs(spark, data_dir):
    rows = read_pandas(data_dir, "documents")[
        ["doc_id", "text", "source"]
    ].values.tolist()
    result = source_mix(spark, data_dir)
    plan_rows = result.collect()
    sizes = {doc_id: len(words(text)) for doc_id, text, _ in rows}
    assert_meets_targets(plan_rows, rows, tolerance=0.01)
    assert all(
        (row.size, row.taken) == (sizes[row.doc_id], row.copies * sizes[row.doc_id])
        for row in plan_rows
    )
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )
