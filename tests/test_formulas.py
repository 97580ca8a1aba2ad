import numpy as np
import pytest

from slotcast.functions.catalogue import FORMULAS, WORKFORCE_FORMULAS, cyclic_hour
from slotcast.functions.sql import string_array
from slotcast.functions.target import TargetScale
from slotcast.operators.lookup import create_local_table


def _evaluate_formula(spark, name: str, **inputs: float | None) -> float | None:
    df = create_local_table(
        spark,
        [tuple(inputs.values())],
        ", ".join(f"{column} double" for column in inputs),
    )
    return FORMULAS.derive(df, [name]).first()[name]


def test_formulas_with_missing_inputs_are_skipped_and_logged(spark, caplog):
    df = create_local_table(
        spark, [(6.0, 2.0)], "staff_on_floor double, robot_active double"
    )
    assert FORMULAS.derive(df, WORKFORCE_FORMULAS).columns == [
        *df.columns,
        "human_robot_density",
    ]
    assert (
        "ops_pressure_idx, low_tenure_risk, staff_x_low_tenure, congestion_tenure_weighted"
        in caplog.text
    )


def test_unknown_formula_raises_key_error(spark):
    with pytest.raises(KeyError, match="typo"):
        FORMULAS.derive(spark.range(1), ["typo"])


def test_fallbacks_are_resolved_by_schema_not_per_row(spark):
    base = {
        "order_inflow_15m": 10,
        "robot_active": 4,
        "one_way_ratio": 0.5,
        "intersection_count": 6,
    }
    assert _evaluate_formula(spark, "workload_intensity", **base) == 6
    assert (
        _evaluate_formula(
            spark, "workload_intensity", **base, trip_distance_mean=2, robot_count=1
        )
        == 10
    )
    assert (
        _evaluate_formula(
            spark,
            "workload_intensity",
            **base,
            trip_distance_mean=2,
            avg_trip_distance=None,
        )
        is None
    )
    assert (
        _evaluate_formula(
            spark,
            "density_stress",
            robot_active=2,
            congestion_score=5,
            total_aisle_length=9.9,
        )
        == 1
    )


def test_clipping_preserves_nulls_and_division_by_zero_returns_null(spark):
    assert _evaluate_formula(spark, "explosion_factor", pack_utilization=None) is None
    assert _evaluate_formula(
        spark, "explosion_factor", pack_utilization=7
    ) == pytest.approx(0.999 / 0.011)
    assert (
        _evaluate_formula(
            spark, "sensor_noise_stress", floor_vibration_idx=1, ambient_noise_db=None
        )
        is None
    )
    assert (
        _evaluate_formula(spark, "low_tenure_risk", worker_avg_tenure_months=-1) is None
    )


def test_only_the_preferred_hour_column_is_encoded():
    assert cyclic_hour(["time_slot", "hour"]) == ("hour_sin", "hour_cos")


@pytest.mark.parametrize("scale", TargetScale)
def test_target_scales_clip_and_invert(spark, scale):
    np.testing.assert_allclose(
        scale.inverse(scale.forward(np.array([-2.0, 0, 9]))), [0, 0, 9]
    )
    targets_df = create_local_table(spark, [(-2.0,), (9.0,), (None,)], "y double")
    round_trip_df = targets_df.selectExpr(scale.inverse_sql(scale.forward_sql("y")))
    assert [row[0] for row in round_trip_df.collect()] == [0, pytest.approx(9), None]


def test_sql_string_literals_preserve_special_characters(spark):
    texts = ["it's", "back\\slash\\", "${spark.app.name}", "two\nlines", "100%_"]
    assert spark.range(1).selectExpr(string_array(texts)).first()[0] == texts
