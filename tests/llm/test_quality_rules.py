import random
import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, lit, reflect, size, when

from slotcast.llm import quality_rules, queries, queries_sql
from slotcast.llm.quality_rules import (
    RULES,
    TOO_SHORT,
    QualityRule,
    RuleProfile,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from slotcast.sources.tables import Warehouse
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    count_rows,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, physical_plan, read_pandas, run_sql

REPORT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def make_rule_profiles(rules):
    return [RuleProfile(rule, cost=1, rejection=0) for rule in rules]


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_on_random_and_edge_case_texts(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "ab ",
        "\n",
        "a\n",
        "\r\n",
        "😀",
        "#",
        "<>",
        "\u00a0",
        "\x0b",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for doc_id in range(200)
    ] + EDGE_CASE_ROWS
    rows.append((999, "again " * 20_000))
    result = apply_cascade(
        with_clashing_columns(documents(spark, rows)),
        make_rule_profiles(RULES),
        REPORT_COLUMNS,
    )
    expected = Counter(
        (doc_id, "mine", *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert count_rows(result, "doc_id", "words", *REPORT_COLUMNS) == expected


def test_each_rule_detects_its_violation_in_either_order(spark):
    # Synthetic texts, deliberately corrupted to trigger each rule.
    clean = generate_text(1, 80)
    text_by_failed_rule = {
        None: generate_text(1, 50),
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{clean} {clean}",
        "repeated_lines": clean + "\nx" * 5,
        "symbols": clean.replace(" ", "# "),
        "capitals": clean.upper(),
        "word_length": clean.replace(" ", "x" * 20 + " "),
    }
    docs = documents(spark, text_by_failed_rule.items(), "expected string, text string")
    for rules in (RULES, RULES[::-1]):
        result = apply_cascade(docs, make_rule_profiles(rules))
        assert count_rows(result, "expected", "failed_rule", "kept").keys() == {
            (name, name, not name) for name in text_by_failed_rule
        }


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = QualityRule(
        "trap", lambda metrics: assert_true(metrics["n_words"] >= 50).isNotNull()
    )
    result = apply_cascade(
        documents(spark, [(1, "short"), (2, generate_text(2, 60))]),
        make_rule_profiles([TOO_SHORT, raising_rule]),
    )
    assert dict(result.select("doc_id", "kept").collect()) == {1: False, 2: True}


def test_rules_are_ordered_by_marginal_rejection_per_cost():
    broad, redundant, narrow, expensive = (
        QualityRule(name, TOO_SHORT.rejects)
        for name in ("wide", "twin", "narrow", "dear")
    )
    outcomes = {
        (True, True, False, True): 40,
        (False, False, True, True): 10,
        (False, False, False, True): 25,
    }
    cascade = order_rules(
        [broad, redundant, narrow, expensive],
        [1, 2, 1, 50],
        outcomes | {(False,) * 4: 25},
    )
    assert [step.rule for step in cascade] == [broad, narrow, expensive, redundant]
    assert [step.rejection for step in cascade] == [0.4, 10 / 60, 0.5, 0]


def test_planner_puts_cheap_selective_rule_first(spark):
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 40 if doc_id % 2 else 2000))
            for doc_id in range(200)
        ],
    )
    # This rule rejects the same texts as TOO_SHORT, but sleeps for 100 ms first.
    sleep_expr = reflect(lit("java.lang.Thread"), lit("sleep"), lit(100).cast("long"))
    slow_rule = QualityRule(
        "dawdler",
        lambda metrics: (F.hash(sleep_expr) != 0) & TOO_SHORT.rejects(metrics),
    )
    cascade = plan_cascade(docs, [slow_rule, *RULES[::-1]])
    costs = {step.rule.name: step.cost for step in cascade}
    assert (cascade[0].rule, cascade[0].rejection) == (TOO_SHORT, 0.5)
    assert costs["dawdler"] >= 10**8 > costs["too_short"]


def test_rule_cost_excludes_reported_metrics(spark, monkeypatch):
    def slow_count(text, words):
        sleep_expr = reflect(
            lit("java.lang.Thread"), lit("sleep"), lit(100).cast("long")
        )
        return when(F.hash(sleep_expr) != 0, size(words))

    names = "unreported", "reported"
    for name in names:
        monkeypatch.setitem(quality_rules.METRICS, name, slow_count)
    rules = [
        QualityRule(name, lambda metrics, name=name: metrics[name] < 50)
        for name in names
    ]
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 40 + doc_id)) for doc_id in range(20)]
    )
    first, second = plan_cascade(docs, rules, report=["reported"])
    assert (first.rule.name, first.rejection) == ("reported", 0.5)
    assert second.cost >= 10**8 > first.cost


def test_planner_treats_null_texts_as_too_short(spark):
    first, *rest = plan_cascade(
        documents(spark, [(1, None), (None, None), (3, generate_text(3, 60))]),
        RULES[::-1],
    )
    assert (first.rule, first.rejection, {step.rejection for step in rest}) == (
        TOO_SHORT,
        2 / 3,
        {0},
    )


def test_empty_input_preserves_rule_order_and_returns_no_rows(spark):
    cascade = plan_cascade(documents(spark, []))
    assert [step.rule for step in cascade] == list(RULES)
    assert apply_cascade(documents(spark, []), cascade, REPORT_COLUMNS).collect() == []


def test_query_matches_sql_without_python_udfs_or_shuffle(spark, data_dir):
    result = queries.quality_filter(spark, data_dir)
    assert_same_rows(result, run_sql(queries_sql.QUALITY_FILTER, data_dir))
    metric_rows = (
        (row.doc_id, *reference_quality_metrics(row.text))
        for row in read_pandas(data_dir, "documents").itertuples()
    )
    expected = Counter(
        (*row, row[1] < 50 or 100 * row[-1] > 50 * row[1]) for row in metric_rows
    )
    assert count_rows(result, "doc_id", *REPORT_COLUMNS, "base_failed") == expected
    assert not re.search("Python|Arrow|Exchange", physical_plan(result))


def test_additional_rules_agree_with_quality_labels(spark, data_dir):
    labelled_df = queries.quality_filter(spark, data_dir).join(
        Warehouse(spark, data_dir).table("labels"), "doc_id"
    )
    counts = count_rows(labelled_df.where("NOT base_failed"), "quality", "kept")
    assert (
        counts[1, False] <= 0.01 * counts[1, True]
        and counts[0, True] <= 0.1 * counts[0, False]
    )
