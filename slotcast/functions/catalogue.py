"""Row-level warehouse feature formulas, grouped by family. A null input or division by zero yields null."""

from collections.abc import Collection

from slotcast.functions.formulas import FormulaCatalogue
from slotcast.functions.sql import clip_lower, clip_upper

# Site layout density.
DENSITY_FORMULAS = {
    "floor_area_per_robot": "try_divide({floor_area_sqm}, {robot_total} + 1)",
    "intersection_density": "try_divide({intersection_count}, {floor_area_sqm} + 1)",
    "aisle_compactness": "try_divide({layout_compactness}, {aisle_width_avg} + 0.001D)",
    "route_constraint": "{one_way_ratio} * {intersection_count}",
    "charger_ratio": "try_divide({robot_total}, {charger_count} + 1)",
    "pack_station_per_area": "try_divide({pack_station_count}, {floor_area_sqm} + 1)",
}

# Site capacity per robot.
CAPACITY_FORMULAS = {
    "aisle_per_robot": "try_divide({aisle_count}, {robot_total} + 1)",
    "station_per_robot": "try_divide({pack_station_count}, {robot_total} + 1)",
    "trip_intensity": "try_divide({robot_total}, {floor_area_sqm} * ({aisle_count} + 1) + 1)",
}

# Ease of robot movement between racks.
PATH_FORMULAS = {
    "path_complexity": "try_divide({floor_area_sqm} / coalesce(nullif({obstacle_ratio}, 0), 0.001D), {rack_count} + 1)",
}

# Slot load relative to the site's chargers, packing stations and floor area.
EFFICIENCY_FORMULAS = {
    "charger_load": "try_divide({robot_active}, {charger_count} + 1)",
    "inflow_per_station": "try_divide({order_inflow_15m}, {pack_station_count} + 1)",
    "active_area_ratio": "try_divide({floor_area_per_robot}, {robot_active} + 1)",
}

# Interactions between battery, charging, inflow and congestion metrics.
INTERACTION_FORMULAS = {
    "charging_per_active": "try_divide({robot_charging}, {robot_active} + 1)",
    "low_battery_x_battery_mean": "{low_battery_ratio} * {battery_mean}",
    "inflow_x_congestion": "{order_inflow_15m} * {congestion_score}",
    "battery_stress": "try_divide({battery_mean}, {congestion_score} + 1)",
    "battery_risk": "(1 - {battery_mean}) * {low_battery_ratio}",
}

# Staff headcount and tenure relative to robot load and congestion.
WORKFORCE_FORMULAS = {
    "ops_pressure_idx": "try_divide({order_inflow_15m}, {robot_active} + 1)",
    "human_robot_density": "try_divide({staff_on_floor}, {robot_active} + 1)",
    "low_tenure_risk": "try_divide(1D, {worker_avg_tenure_months} + 1)",
    "staff_x_low_tenure": "try_divide({staff_on_floor}, {worker_avg_tenure_months} + 1)",
    "congestion_tenure_weighted": "try_divide({congestion_score}, {worker_avg_tenure_months} + 1)",
}

# Network, noise and vibration stress.
INFRASTRUCTURE_FORMULAS = {
    "network_bottleneck": "try_divide({network_latency_ms}, abs({wifi_signal_db}) + 1)",
    "network_instability": "{network_latency_ms} - {wifi_signal_db}",
    "latency_per_active_robot": "try_divide({network_latency_ms}, {robot_active} + 1)",
    "sensor_noise_stress": "{floor_vibration_idx} * {_log_noise}",
    "infra_stability_risk": "{network_latency_ms} * (1 + {floor_vibration_idx}) * {_log_noise}",
    "environment_stress": "{ambient_noise_db} + {floor_vibration_idx}",
}

# Sensor stress that grows exponentially with congestion.
COMPOUND_STRESS_FORMULAS = {
    "congestion_noise_explosive": "exp({_limited_congestion} / 100) * {sensor_noise_stress}",
}

# Slot load relative to site size.
SITE_LOAD_FORMULAS = {
    "robot_active_per_area": "try_divide({robot_active}, {floor_area_sqm} + 1)",
    "inflow_per_aisle": "try_divide({order_inflow_15m}, {aisle_count} + 1)",
}

# Queueing effects: saturation, nonlinear growth near full utilisation, aisle stress and travel workload.
MECHANICS_FORMULAS = {
    "saturation_index": "try_divide({order_inflow_15m}, ({pack_station_count} + 1) * ({_battery_pct} / 100 + 1e-6))",
    "explosion_factor": "try_divide({_capped_utilisation}, 1.01D - {_capped_utilisation})",
    "density_stress": "try_divide({_fleet} * {congestion_score}, {_aisle_length} + 0.1D)",
    "workload_intensity": "try_divide({order_inflow_15m} * {_trip_length}, {_fleet} + 1)",
}

# Candidate hour-of-day columns in priority order, and their cyclical (sine/cosine) encodings.
HOUR_COLUMNS = ("shift_hour", "hour", "time_slot")
CYCLIC_FORMULAS = {
    f"{hour_col}_{trig_fn}": f"round({trig_fn}(2 * pi() * {{{hour_col}}} / 24), 9)"
    for hour_col in HOUR_COLUMNS
    for trig_fn in ("sin", "cos")
}

# Subexpressions shared by the formulas above. A tuple lists alternatives in priority order.
_INTERMEDIATE_TERMS = {
    "_log_noise": f"log1p({clip_lower('{ambient_noise_db}', 0)})",
    "_limited_congestion": clip_upper(clip_lower("{congestion_score}", -200), 200),
    "_battery_pct": "if({battery_mean} > 1, {battery_mean}, {battery_mean} * 100)",
    "_utilisation": (
        "{pack_utilization}",
        "try_divide({inflow_per_station}, {inflow_per_station} + 20)",
    ),
    "_capped_utilisation": clip_upper("{_utilisation}", 0.999),
    "_fleet": ("{robot_count}", "{robot_active}"),
    "_aisle_length": ("{total_aisle_length}", "{aisle_count} * {aisle_width_avg}"),
    "_trip_length": (
        "{avg_trip_distance}",
        "{mean_trip_distance}",
        "{trip_distance_mean}",
        "{route_constraint}",
    ),
}

FORMULAS = FormulaCatalogue(
    DENSITY_FORMULAS
    | CAPACITY_FORMULAS
    | PATH_FORMULAS
    | EFFICIENCY_FORMULAS
    | INTERACTION_FORMULAS
    | WORKFORCE_FORMULAS
    | INFRASTRUCTURE_FORMULAS
    | COMPOUND_STRESS_FORMULAS
    | SITE_LOAD_FORMULAS
    | MECHANICS_FORMULAS
    | CYCLIC_FORMULAS
    | _INTERMEDIATE_TERMS
)


def cyclic_hour(columns: Collection[str]) -> tuple[str, str]:
    """Return the sine and cosine formula names for the highest-priority hour column in ``columns``."""
    hour_col = next((name for name in HOUR_COLUMNS if name in columns), HOUR_COLUMNS[0])
    return f"{hour_col}_sin", f"{hour_col}_cos"
