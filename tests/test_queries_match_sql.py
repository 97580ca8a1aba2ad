"""Tests that every query with an exact result matches its DuckDB reference SQL."""

import importlib
import pkgutil
import re

import pytest

import slotcast.queries
from tests.support import assert_same_rows, physical_plan, run_sql, settings_changed


def _collect_query_sql_cases() -> list:
    cases = []
    module_names = {
        module.name for module in pkgutil.iter_modules(slotcast.queries.__path__)
    }
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module, sql_module = (
            importlib.import_module(f"slotcast.queries.{mod}")
            for mod in (name, f"{name}_sql")
        )
        cases += [
            pytest.param(query, getattr(sql_module, query_name.upper()), id=query_name)
            for query_name, query in vars(query_module).items()
            if getattr(query, "__module__", None) == query_module.__name__
            and not query_name.startswith("_")
            and hasattr(sql_module, query_name.upper())
        ]
    return cases


CASES = _collect_query_sql_cases()


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_matches_sql_on_sample_tables(spark, data_dir, query, statement):
    expected = run_sql(statement, data_dir)
    assert len(expected)
    actual_df = query(spark, data_dir)
    assert_same_rows(actual_df, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(actual_df)
    )


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_matches_sql_on_edge_cases_and_skewed_keys_in_non_utc_time_zone(
    spark, odd_dir, as_if_large, query, statement
):
    with settings_changed(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_same_rows(query(spark, odd_dir), run_sql(statement, odd_dir))
