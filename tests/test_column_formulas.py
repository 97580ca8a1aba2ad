from itertools import permutations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lag,
    lit,
    size,
    sqrt,
    transform,
)

from slotcast.functions.column_formulas import find_missing_inputs, derive_columns
from slotcast.operators.lookup import create_local_table
from slotcast.queries.formulas import custom_formula_features
from tests.support import physical_plan, read_pandas, to_pandas


@pytest.fixture
def rows(spark):
    return create_local_table(
        spark, [(1, 4.0), (2, -1.0), (3, None)], "id long, x double"
    )


def test_finds_missing_inputs_in_any_expression_type(rows, capfd):
    cases = [
        (rows.x + col("X") + lit("not a column"), []),
        (col("b") * col("x") + col("a") + col("b"), ["a", "b"]),
        (expr("transform(array(x), each -> each + outer_value)[0]"), ["outer_value"]),
        (
            transform(array("x"), lambda element: element + col("`odd.``name`"))[0],
            ["odd.`name"],
        ),
        (lag("y").over(Window.partitionBy("site").orderBy("id")), ["site", "y"]),
        (col("nested.field"), ["nested"]),
    ]
    assert [find_missing_inputs(rows, formula) for formula, _ in cases] == [
        missing for _, missing in cases
    ]
    assert "UNRESOLVED" not in capfd.readouterr().err


def test_resolves_formula_dependencies_in_any_order(rows):
    formulas = {
        "root": sqrt("x"),
        "filled": coalesce("root", lit(0)),
        "sum": col("root") + col("filled"),
    }
    for order in permutations(formulas):
        derived_df, skipped = derive_columns(
            rows, {name: formulas[name] for name in order}
        )
        assert derived_df.columns == ["id", "x", *order] and not skipped
        assert derived_df.select(*formulas).collect() == [
            (2, 2, 4),
            (None, 0, None),
            (None, 0, None),
        ]


def test_skips_formulas_with_missing_inputs_and_their_dependents(rows, caplog):
    formulas = {"late": col("lost") * 2, "lost": col("x") / col("y"), "kept": -col("x")}
    derived_df, skipped = derive_columns(
        rows, formulas | {"hen": col("egg"), "egg": col("hen")}
    )
    assert (
        derived_df.columns == ["id", "x", "kept"] and "'late': ['lost']" in caplog.text
    )
    assert list(skipped.items()) == [
        ("egg", ["hen"]),
        ("hen", ["egg"]),
        ("late", ["lost"]),
        ("lost", ["y"]),
    ]


def test_name_collisions_and_type_errors_raise_instead_of_skipping(rows):
    with pytest.raises(ValueError, match="names of their own: X"):
        derive_columns(rows, {"X": lit(1)})
    with pytest.raises(AnalysisException, match="DATATYPE_MISMATCH"):
        derive_columns(rows, {"first": col("x") + 1, "second": size("first")})


def test_aisle_formulas_apply_when_layout_input_column_exists(
    spark, tiny_dir, tmp_path
):
    for name in ("train_slots", "test_slots", "layout_info"):
        extra_columns = {"total_aisle_length": 9.9} if name == "layout_info" else {}
        read_pandas(tiny_dir, name).assign(**extra_columns).to_parquet(
            tmp_path / f"{name}.parquet"
        )
    derived_df = custom_formula_features(spark, str(tmp_path))
    pdf = to_pandas(derived_df).dropna()
    assert (
        len(pdf)
        and set(pdf.skipped) == {""}
        and (pdf.aisle_risk == pdf.aisle_load * pdf.jam_risk).all()
    )
    assert "Exchange hash" not in physical_plan(derived_df)
    custom_df = custom_formula_features(
        spark, tiny_dir, {"idle": col("robot_idle"), "b": col("a"), "B2": col("b")}
    )
    assert (
        custom_df.columns == ["split", "id", "idle", "skipped"]
        and custom_df.first().skipped == "B2,b"
    )
