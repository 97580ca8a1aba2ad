"""DuckDB SQL for the row-level feature queries."""

from slotcast.queries.common_sql import LAYOUTS, MESSAGES, SLOTS

_FROM_SLOTS_WITH_LAYOUTS = "FROM slots LEFT JOIN layouts USING (layout_id)"

LAYOUT_ENRICH = f"""
WITH {SLOTS}, {LAYOUTS}, described AS (
    SELECT * EXCLUDE (layout_type),
        floor_area_sqm / nullif(robot_total + 1, 0) AS floor_area_per_robot,
        intersection_count / nullif(floor_area_sqm + 1, 0) AS intersection_density,
        layout_compactness / nullif(aisle_width_avg + 0.001, 0) AS aisle_compactness,
        one_way_ratio * intersection_count AS route_constraint,
        robot_total / nullif(charger_count + 1, 0) AS charger_ratio,
        pack_station_count / nullif(floor_area_sqm + 1, 0) AS pack_station_per_area,
        aisle_count / nullif(robot_total + 1, 0) AS aisle_per_robot,
        pack_station_count / nullif(robot_total + 1, 0) AS station_per_robot,
        robot_total / nullif(floor_area_sqm * (aisle_count + 1) + 1, 0) AS trip_intensity,
        floor_area_sqm / if(obstacle_ratio != 0, obstacle_ratio, 0.001) / nullif(rack_count + 1, 0) AS path_complexity,
        if(layout_type IS NULL, -1, dense_rank() OVER (ORDER BY layout_type NULLS LAST) - 1)::INT AS layout_type_enc
    FROM layouts
)
SELECT split, id, layout_id, described.* EXCLUDE (layout_id) FROM slots LEFT JOIN described USING (layout_id)
"""

EFFICIENCY_FEATURES = f"""
WITH {SLOTS}, {LAYOUTS}
SELECT split, id,
    robot_active / nullif(charger_count + 1, 0) AS charger_load,
    order_inflow_15m / nullif(pack_station_count + 1, 0) AS inflow_per_station,
    floor_area_sqm / nullif(robot_total + 1, 0) / nullif(robot_active + 1, 0) AS active_area_ratio
{_FROM_SLOTS_WITH_LAYOUTS}
"""

INTERACTION_FEATURES = f"""
WITH {SLOTS}
SELECT split, id,
    robot_charging / nullif(robot_active + 1, 0) AS charging_per_active,
    low_battery_ratio * battery_mean AS low_battery_x_battery_mean,
    order_inflow_15m * congestion_score AS inflow_x_congestion,
    battery_mean / nullif(congestion_score + 1, 0) AS battery_stress,
    (1 - battery_mean) * low_battery_ratio AS battery_risk
FROM slots
"""

WORKFORCE_FEATURES = f"""
WITH {SLOTS}
SELECT split, id,
    order_inflow_15m / nullif(robot_active + 1, 0) AS ops_pressure_idx,
    staff_on_floor / nullif(robot_active + 1, 0) AS human_robot_density,
    1 / tenure AS low_tenure_risk,
    staff_on_floor / tenure AS staff_x_low_tenure,
    congestion_score / tenure AS congestion_tenure_weighted
FROM (SELECT *, nullif(worker_avg_tenure_months + 1, 0) AS tenure FROM slots)
"""

INFRASTRUCTURE_FEATURES = f"""
WITH {SLOTS}, prepared AS (
    SELECT *,
        ln(1 + (ambient_noise_db + abs(ambient_noise_db)) / 2) AS noise,
        sign(congestion_score) * least(abs(congestion_score), 200) AS congestion
    FROM slots
)
SELECT split, id,
    network_latency_ms / (abs(wifi_signal_db) + 1) AS network_bottleneck,
    network_latency_ms - wifi_signal_db AS network_instability,
    network_latency_ms / nullif(robot_active + 1, 0) AS latency_per_active_robot,
    floor_vibration_idx * noise AS sensor_noise_stress,
    network_latency_ms * (1 + floor_vibration_idx) * noise AS infra_stability_risk,
    ambient_noise_db + floor_vibration_idx AS environment_stress,
    exp(congestion / 100) * floor_vibration_idx * noise AS congestion_noise_explosive
FROM prepared
"""

CYCLIC_HOUR_FEATURES = f"""
WITH {SLOTS}
SELECT split, id,
    round(sin(2 * pi() * shift_hour / 24), 9) AS shift_hour_sin,
    round(cos(2 * pi() * shift_hour / 24), 9) AS shift_hour_cos
FROM slots
"""

SATURATION = """order_inflow_15m / nullif(
    (pack_station_count + 1) * (if(battery_mean > 1, battery_mean, battery_mean * 100) / 100 + 0.000001), 0
) AS saturation_index"""

MECHANICS_FEATURES = f"""
WITH {SLOTS}, {LAYOUTS}
SELECT split, id, {SATURATION},
    utilisation / (1.01 - utilisation) AS explosion_factor,
    robot_active * congestion_score / nullif(aisle_count * aisle_width_avg + 0.1, 0) AS density_stress,
    order_inflow_15m * avg_trip_distance / nullif(robot_active + 1, 0) AS workload_intensity
FROM (SELECT *, if(pack_utilization > 0.999, 0.999, pack_utilization) AS utilisation {_FROM_SLOTS_WITH_LAYOUTS})
"""

RATIO_FEATURES = f"""
WITH {SLOTS}, {LAYOUTS}
SELECT split, id,
    robot_active / nullif(floor_area_sqm + 1, 0) AS robot_active_per_area,
    order_inflow_15m / nullif(aisle_count + 1, 0) AS inflow_per_aisle,
    congestion_score / nullif(avg(congestion_score) OVER (PARTITION BY split, scenario_id) + 0.000001, 0)
        AS congestion_vs_scenario_mean
{_FROM_SLOTS_WITH_LAYOUTS}
"""

GUARDED_FEED_FEATURES = f"""
WITH {MESSAGES}, {LAYOUTS}, prepared AS (
    SELECT *,
        order_inflow_15m / nullif(pack_station_count + 1, 0) AS pressure,
        pressure / nullif(pressure + 20, 0) AS uncapped,
        if(uncapped > 0.999, 0.999, uncapped) AS utilisation
    FROM messages LEFT JOIN layouts USING (layout_id)
)
SELECT message_id, id,
    utilisation / (1.01 - utilisation) AS explosion_factor,
    robot_count * congestion_score / nullif(aisle_count * aisle_width_avg + 0.1, 0) AS density_stress,
    order_inflow_15m * mean_trip_distance / nullif(robot_count + 1, 0) AS workload_intensity,
    round(sin(2 * pi() * time_slot / 24), 9) AS time_slot_sin,
    round(cos(2 * pi() * time_slot / 24), 9) AS time_slot_cos,
    order_inflow_15m / nullif(robot_active + 1, 0) AS ops_pressure_idx,
    staff_on_floor / nullif(robot_active + 1, 0) AS human_robot_density
FROM prepared
"""

CUSTOM_FORMULA_FEATURES = f"""
WITH {SLOTS}, {LAYOUTS}, jams AS (
    SELECT *, congestion_score * (1 + low_battery_ratio) AS jam_risk,
        order_inflow_15m * congestion_score / 100 AS jam_load,
        floor_area_sqm / nullif(robot_total + 1, 0) AS area_per_robot
    {_FROM_SLOTS_WITH_LAYOUTS}
)
SELECT split, id, jam_load / nullif(jam_risk + 1, 0) AS load_per_risk, jam_risk, jam_load,
    coalesce(area_per_robot, 1) * congestion_score AS area_stress, area_per_robot, 'aisle_load,aisle_risk' AS skipped
FROM jams
"""
