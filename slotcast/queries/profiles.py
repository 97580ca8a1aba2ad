"""Data profiling for the slot tables: missing values, distributions, correlations, samples and drift."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr, percentile_approx

from slotcast.functions.sql import number
from slotcast.operators.correlation import rank_by_correlation
from slotcast.operators.lookup import prepare_join_table
from slotcast.operators.matrix import Matrix
from slotcast.operators.profiling import column_profile, drift
from slotcast.operators.quantiles import Quantile, group_quantiles
from slotcast.operators.sampling import sample_keys
from slotcast.plans.history import scenario_panel, with_history
from slotcast.plans.profile_report import Profile, run_profile_report
from slotcast.schema import (
    CONGESTION,
    ID,
    LAGGED_SIGNALS,
    LAYOUT,
    MEASURES,
    SIGNALS,
    SLOT_KEYS,
    TARGET,
    TEST,
    TRAIN,
)
from slotcast.session import run_concurrently
from slotcast.sources.tables import Warehouse, with_split
from slotcast.storage import new_temp_path

SAMPLE_CAPS = (5000, 25000)

# Maps each report to the SQL expressions for the summary's `item` and `figure` columns.
_REPORT_METRICS = {
    "missing": ("column_name", "missing_pct"),
    "histogram": ("string(bin)", "double(n_rows)"),
    "correlation": ("feature", "correlation"),
    "matrix": ("column_a || '|' || column_b", "correlation"),
}


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all profiling reports for the training table, and return the metrics from the four tabular ones."""
    reports = run_profile_report(
        Warehouse(spark, data_dir).train,
        output_dir or new_temp_path(spark, "profile_report"),
    )
    summaries = [
        reports[name].selectExpr(
            f"'{name}' AS report", f"{item_expr} AS item", f"{metric_expr} AS figure"
        )
        for name, (item_expr, metric_expr) in _REPORT_METRICS.items()
    ]
    return reduce(DataFrame.union, summaries)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 training columns with the most missing values."""
    return Profile(Warehouse(spark, data_dir).train).missing()


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the delay with 60 equal-width bins."""
    return Profile(Warehouse(spark, data_dir).train).histogram()


def target_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of the delay, plus a version scaled to overlay its histogram."""
    return Profile(Warehouse(spark, data_dir).train).density()


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 measures most correlated with the delay."""
    return Profile(Warehouse(spark, data_dir).train).correlation()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairwise correlations among the delay and the 34 measures most correlated with it."""
    return Profile(Warehouse(spark, data_dir).train).matrix()


def top_feature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 5,000 complete rows of the five measures most correlated with the delay, for pair plots."""
    return Profile(Warehouse(spark, data_dir).train).sample()


def capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw deterministic uniform samples of exactly 5,000 and 25,000 training slots, or all if there are fewer."""
    train = Warehouse(spark, data_dir).train
    samples = [
        sample_keys(train, ID, cap).selectExpr(f"{cap} AS sample_cap", ID)
        for cap in SAMPLE_CAPS
    ]
    return train.join(prepare_join_table(reduce(DataFrame.union, samples)), ID).select(
        "sample_cap", *SLOT_KEYS
    )


def derived_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lag and rolling features and their source columns by correlation with the delay."""
    train = Warehouse(spark, data_dir).train
    features = with_history(
        scenario_panel(train), lagged=LAGGED_SIGNALS, rolled=SIGNALS
    ).rows
    ranking = rank_by_correlation(
        features,
        [name for name in features.columns if name.startswith(SIGNALS)],
        TARGET,
    )
    return ranking.select("feature", "n_pairs", "correlation", "corr_rank")


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's null rate, mean and distribution (KS distance) between train and test."""
    tables = Warehouse(spark, data_dir)
    return drift(tables.train, tables.test, MEASURES)


def approx_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts, min and max, and approximate distinct counts and quantiles per split and measure."""
    tables = Warehouse(spark, data_dir)

    def profile(slots: DataFrame, split: str) -> DataFrame:
        quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
        return with_split(
            column_profile(Matrix.pack(slots, MEASURES), quantiles, rank_error=0.001),
            split,
        )

    train, test = run_concurrently(
        spark,
        [partial(profile, tables.train, TRAIN), partial(profile, tables.test, TEST)],
    )
    return train.union(test)


def approx_layout_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay's mean and approximate upper quantiles per layout, plus an overall row as layout -1."""
    quantiles = {"p50": 0.5, "p55": 0.55, "p90": 0.9, "p99": 0.99}
    slots = Warehouse(spark, data_dir).train.selectExpr(LAYOUT, TARGET, "1 AS slot")
    # Add an all-null row, which the aggregates ignore, so the rollup emits its grand total even on empty input.
    padded = slots.union(spark.sql("SELECT NULL, NULL, NULL"))
    return (
        padded.rollup(LAYOUT)
        .agg(
            expr(f"if(grouping({LAYOUT}) = 1, 'all', 'layout') AS scope"),
            count("slot").alias("n_rows"),
            count(TARGET).alias("n_labelled"),
            avg(TARGET).alias("mean_delay"),
            percentile_approx(TARGET, list(quantiles.values()), accuracy=5000).alias(
                "quantiles"
            ),
        )
        .where("n_rows > 0 OR scope = 'all'")
        .selectExpr(
            "scope",
            f"if(scope = 'all', -1, {LAYOUT}) AS {LAYOUT}",
            "n_rows",
            "n_labelled",
            "mean_delay",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(quantiles)),
        )
    )


def critical_state_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and median delay by quartile of low-battery ratio and of congestion, to show their joint effect."""
    bucket_cols = {
        "low_battery_band": "low_battery_ratio",
        "congestion_band": CONGESTION,
    }
    complete_rows = (
        Warehouse(spark, data_dir).train.select(*bucket_cols.values(), TARGET).dropna()
    )
    readings = complete_rows.unpivot(
        [], list(bucket_cols.values()), "measure", "reading"
    )
    quartiles = {f"cut_{n}": Quantile(n / 4, interpolated=False) for n in (1, 2, 3)}
    quartile_rows = group_quantiles(
        readings, ["measure"], "reading", quartiles
    ).collect()
    cut_points = {measure: values for measure, *values in quartile_rows}
    bucket_exprs = [
        " + ".join(
            [
                "0",
                *(
                    f"int({measure} > {number(cut)})"
                    for cut in cut_points.get(measure, ())
                ),
            ]
        )
        + f" AS {alias}"
        for alias, measure in bucket_cols.items()
    ]
    bucketed = complete_rows.selectExpr(*bucket_exprs, TARGET)
    means = bucketed.groupBy(*bucket_cols).agg(
        count("*").alias("n_rows"), avg(TARGET).alias("mean_delay")
    )
    return means.join(
        group_quantiles(
            bucketed, list(bucket_cols), TARGET, {"median_delay": Quantile()}
        ),
        list(bucket_cols),
    )
