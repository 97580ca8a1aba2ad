import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from slotcast.llm.ordinal import fit_cumulative_logit
from slotcast.llm.queries import train_severity_model, toxicity_grades
from slotcast.llm.toxicity import SeverityModel
from slotcast.sources.tables import Warehouse
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    count_rows,
    with_clashing_columns,
)
from tests.support import physical_plan, read_pandas, to_pandas

LABEL_SCHEMA = "doc_id long, grade int"
# Synthetic toxic terms, one list for each grade above 0.
INSULTS = [["snarkle", "grumbix"], ["vexward", "blorthy"], ["zzarnak", "quorrax"]]


def generate_graded_text(doc_id):
    rng = random.Random(doc_id)
    return (
        " ".join(
            [
                generate_text(doc_id, rng.randrange(10, 150)),
                *map(rng.choice, INSULTS[: doc_id % 4]),
            ]
        )
        + "!"
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [(doc_id, generate_graded_text(doc_id)) for doc_id in range(400)]
        + EDGE_CASE_ROWS,
    )
    edge_case_labels = [
        (None, 3),
        (904, None),
        (5, 0),
        (5, 1),
        (901, 0),
        (906, 0),
        (908, 0),
        (123_456, 2),
    ]
    labels = documents(
        spark,
        [(doc_id, doc_id % 4) for doc_id in range(400)] + edge_case_labels,
        LABEL_SCHEMA,
    )
    return SeverityModel.fit(
        with_clashing_columns(docs),
        labels.selectExpr("*", "'x' AS text"),
        max_examples=300,
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5, 0.0])
    thresholds = np.array([-0.5, 1.0, 2.0])
    features = rng.random((30_000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_weights, fitted_thresholds = fit_cumulative_logit(
        *np.nonzero(features), grades, 4, l2=0.1
    )
    assert fitted_weights == pytest.approx(weights, abs=0.08)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.08)


def test_predicts_grades_and_increasing_severity_on_held_out_texts(spark, model):
    assert model.grades == (0, 1, 2, 3) and list(model.thresholds) == sorted(
        model.thresholds
    )
    scored_df = model.score(
        documents(
            spark,
            [
                (doc_id, generate_graded_text(doc_id).upper())
                for doc_id in range(1000, 1200)
            ],
        )
    )
    pdf = to_pandas(scored_df)
    assert (pdf.grade == pdf.doc_id % 4).mean() > 0.95 and (
        pdf.toxic == (pdf.grade > 0)
    ).all()
    assert pdf.groupby(pdf.doc_id % 4).severity.mean().tolist() == pytest.approx(
        [0, 1, 2, 3], abs=0.2
    )
    assert "Python" not in physical_plan(scored_df)


def test_detects_toxic_term_at_end_of_long_text(spark, model):
    [row] = (
        model.score(documents(spark, [(1, "plain " * 100_000 + "snarkle")]))
        .select("toxic")
        .collect()
    )
    assert row.toxic


def test_repeated_terms_and_prefix_matches_use_log_term_frequency(spark):
    model = SeverityModel(("ox", "snar-", "snarkle"), (0.5, 1.0, 0.25), (0, 1), (2.0,))
    texts = [
        "sna snar oxen",
        "Ox, snarkle",
        "snarly snarkles SNARKLE snarkle",
        "ox " * 100,
    ]
    scores = np.array(
        [0, 1.75, 1 + np.log(4) + 0.25 * (1 + np.log(2)), 0.5 * (1 + np.log(100))]
    )
    pdf = to_pandas(model.score(documents(spark, enumerate(texts))), "doc_id")
    assert pdf.severity.tolist() == pytest.approx(1 / (1 + np.exp(2 - scores)))
    assert pdf.toxic.tolist() == [False, False, True, True]


def test_drop_toxic_preserves_edge_case_rows_and_schema(spark, model):
    docs = with_clashing_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (1, "snarkle"), (2, "snarkle vexward zzarnak")]
        )
    )
    filtered_df = model.drop_toxic(docs, reject_from=2)
    assert filtered_df.dtypes == docs.dtypes
    assert count_rows(filtered_df, "doc_id", "grade", "score") == count_rows(
        docs.where("NOT doc_id <=> 2"), "doc_id", "grade", "score"
    )
    assert dict(model.score(docs).dtypes)["grade"] == "int"
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "grade"), [([], 0), ([(904, 2)], 2), ([(904, 0), (905, 0), (907, 1)], 0)]
)
def test_predicts_constant_grade_with_too_few_labels(spark, labels, grade):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored_df = SeverityModel.fit(docs, documents(spark, labels, LABEL_SCHEMA)).score(
        docs
    )
    assert count_rows(scored_df, "grade", "toxic") == {
        (grade, grade > 0): len(EDGE_CASE_ROWS)
    }


def test_score_equal_to_threshold_gets_lower_grade(spark):
    scored_df = SeverityModel(("ox",), (2.0,), (0, 1), (2.0,)).score(
        documents(spark, [(1, "ox")])
    )
    assert scored_df.select("severity", "grade", "toxic").first() == (0.5, 0, False)


def test_fit_ignores_labels_without_matching_documents(spark):
    docs = documents(
        spark, [(doc_id, generate_graded_text(doc_id)) for doc_id in range(200)]
    )
    labels = spark.range(100_000).selectExpr("id AS doc_id", "int(id % 4) AS grade")
    fitted = SeverityModel.fit(docs, labels, max_examples=500)
    assert (
        fitted == SeverityModel.fit(docs, labels.where("doc_id < 200"))
        and "snarkle" in fitted.terms
    )


def test_fit_learns_all_5000_toxic_terms(spark):
    insult_expr = "if(id < 30000, concat(' q', conv(id % 5000, 10, 36)), '')"
    docs = spark.range(80_000).selectExpr(
        "id AS doc_id", f"concat(conv(id, 10, 20), {insult_expr}) AS text"
    )
    fitted = SeverityModel.fit(
        docs,
        docs.selectExpr("doc_id", "int(doc_id < 30000) AS grade"),
        max_examples=80_000,
    )
    assert sum(term.startswith("q") for term in fitted.terms) == 5000
    assert count_rows(fitted.score(docs.where("doc_id % 10 = 0")), "toxic") == {
        (True,): 3000,
        (False,): 5000,
    }


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    warehouse = Warehouse(spark, Path(data_dir).with_name("sf0.1"))
    docs = warehouse.table("documents")
    labels = warehouse.table("labels")
    fitted = SeverityModel.fit(
        docs, labels.where("doc_id % 4 > 0"), "toxic", escalate_at=(4, 8)
    )
    assert fitted.grades == (0, 1, 2, 3)
    held_out_df = docs.join(
        labels.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    counts = count_rows(fitted.score(held_out_df), "truth", "toxic")
    assert counts[True, True] > 0.8 * (counts[True, True] + counts[True, False])
    assert counts[False, True] < 0.01 * counts[False, False]


def test_query_scores_with_penalised_maximum_likelihood_weights(spark, data_dir):
    def extract_features(text):
        words = re.findall(r"[^\W_]+", text.lower())
        terms = words + [
            f"{word[:length]}-"
            for length in (4, 6)
            for word in words
            if len(word) > length
        ]
        return {term: 1 + np.log(count) for term, count in Counter(terms).items()}

    docs = (
        read_pandas(data_dir, "documents")
        .merge(read_pandas(data_dir, "labels"), "left")
        .set_index("doc_id")
    )
    features = docs.text.sort_index().map(extract_features)
    labels = docs.dropna(subset="toxic").drop_duplicates("text").toxic
    model = train_severity_model(
        spark, Warehouse(spark, data_dir).table("documents"), data_dir
    )
    weights = Counter(dict(zip(model.terms, model.weights)))
    scores = features.map(
        lambda values: sum(weights[term] * value for term, value in values.items())
    )
    severity = 1 / (1 + np.exp(model.thresholds[0] - scores))
    pdf = to_pandas(toxicity_grades(spark, data_dir), "doc_id")
    assert (
        pdf.severity.tolist() == pytest.approx(severity.tolist(), abs=1e-4)
        and 0.05 < pdf.toxic.mean() < 0.2
    )

    # The penalised log-likelihood is strictly concave, so these first-order conditions hold only at its maximum.
    residuals = (labels - severity).dropna()
    gradient = Counter()
    for doc_id, residual in residuals.items():
        gradient.update(
            {term: residual * value for term, value in features[doc_id].items()}
        )
    assert residuals.sum() == pytest.approx(0, abs=1e-3)
    assert [gradient[term] for term in weights] == pytest.approx(
        [0.3 * w for w in weights.values()], abs=0.01
    )
