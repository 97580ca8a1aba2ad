"""Column names and declared schemas of the warehouse tables."""

ID = "id"
LAYOUT = "layout_id"
SCENARIO = "scenario_id"
TARGET = "avg_delay_minutes_next_30m"
SLOT_KEYS = (ID, LAYOUT, SCENARIO)

SPLIT = "split"
TRAIN = "train"
TEST = "test"
IS_TRAIN = f"{SPLIT} = '{TRAIN}'"
IS_TEST = f"{SPLIT} = '{TEST}'"

LAYOUT_TYPE = "layout_type"
SLOTS_PER_SCENARIO = 25

# Strings that represent a missing value in CSV exports.
NULL_MARKERS = ("", "NA", "NaN", "nan", "null")

# Candidate columns for sorting a scenario's slots by time. The first one present is used, followed by the id.
TIME_COLUMNS = ("time_idx", "time_step", "timeslot", "timestamp")

# Measures that a site records for every slot, sorted by code point.
MEASURES = tuple("""
    agv_task_success_rate air_quality_idx aisle_traffic_score ambient_noise_db avg_charge_wait
    avg_idle_duration_min avg_items_per_order avg_package_weight_kg avg_recovery_time avg_trip_distance
    backorder_ratio barcode_read_success_rate battery_cycle_count_avg battery_mean battery_std
    blocked_path_15m bulk_order_ratio charge_efficiency_pct charge_queue_length co2_level_ppm
    cold_chain_ratio cold_storage_temp_c congestion_score conveyor_speed_mps cross_dock_ratio
    daily_forecast_accuracy day_of_week dock_to_stock_hours express_lane_util external_temp_c
    fault_count_15m fleet_age_months_avg floor_vibration_idx forklift_active_count heavy_item_ratio
    humidity_pct hvac_power_kw intersection_wait_time_avg inventory_turnover_rate kpi_otd_pct
    label_print_queue lighting_level_lux lighting_zone_variance loading_dock_util low_battery_ratio
    maintenance_schedule_score manual_override_ratio max_zone_density near_collision_15m network_latency_ms
    order_inflow_15m order_wave_count outbound_truck_wait_min pack_utilization packaging_material_cost
    pallet_wrap_time_min path_optimization_score pick_list_length_avg precipitation_mm prev_shift_volume
    quality_check_rate racking_height_avg_m replenishment_overlap return_order_ratio robot_active
    robot_calibration_score robot_charging robot_firmware_update_days robot_idle robot_utilization
    safety_score_monthly scanner_error_rate shift_handover_delay_min shift_hour sku_concentration
    sort_accuracy_pct staff_on_floor staging_area_util storage_density_pct task_reassign_15m
    unique_sku_15m ups_battery_pct urgent_order_ratio vertical_utilization warehouse_temp_avg
    wifi_signal_db wind_speed_kmh wms_response_time_ms worker_avg_tenure_months zone_temp_variance
    """.split())

# Physical attributes of a site.
LAYOUT_ATTRIBUTES = tuple("""
    floor_area_sqm aisle_width_avg layout_compactness one_way_ratio zone_dispersion robot_total
    charger_count pack_station_count intersection_count ceiling_height_m fire_sprinkler_count
    building_age_years emergency_exit_count aisle_count rack_count obstacle_ratio
    """.split())

# Measures used to build time series features.
INFLOW = "order_inflow_15m"
CONGESTION = "congestion_score"
LAGGED_SIGNALS = (INFLOW, CONGESTION, "low_battery_ratio", "battery_mean")
SIGNALS = (*LAGGED_SIGNALS, "robot_active")

# The live feed reports ten of the measures, plus three feed-only readings.
FEED_MEASURES = (
    *SIGNALS,
    "robot_charging",
    "sku_concentration",
    "staff_on_floor",
    "network_latency_ms",
    "wifi_signal_db",
)
FEED_READINGS = (*FEED_MEASURES, "robot_count", "mean_trip_distance", "time_slot")

FEED_SCHEMA = ", ".join(
    [
        "message_id bigint, id bigint, layout_id bigint, scenario_id bigint, slot_ts timestamp, sent_at timestamp",
        *(f"{name} double" for name in FEED_READINGS),
    ]
)
OUTCOME_SCHEMA = f"id bigint, observed_at timestamp, {TARGET} double"
