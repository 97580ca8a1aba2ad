"""Load warehouse tables from Parquet or CSV with headers, converting NaN to null."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.sql import nan_to_null
from slotcast.operators.lookup import require_unique_key
from slotcast.schema import LAYOUT, SPLIT, TARGET, TEST, TRAIN
from slotcast.session import apply_defaults
from slotcast.sources.headered_csv import read_csv
from slotcast.storage import exists, glob_paths


def read_table(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read a file or directory as CSV if its name ends in ``.csv``, otherwise as Parquet.

    CSV records with more cells than their header are written to ``quarantine`` if set, and raise an error otherwise.
    """
    if not glob_paths(apply_defaults(spark), path):
        raise FileNotFoundError(f"no table at {path}")
    is_csv = path.rstrip("/").lower().endswith(".csv")
    return nan_to_null(
        read_csv(spark, path, quarantine) if is_csv else spark.read.parquet(path)
    )


def with_split(df: DataFrame, split: str) -> DataFrame:
    return df.selectExpr(f"'{split}' AS {SPLIT}", "*")


def union_splits(train: DataFrame, test: DataFrame | None) -> DataFrame:
    """Union train and test with a ``SPLIT`` column, keeping their shared columns and the train target."""
    if test is None:
        return with_split(train, TRAIN)
    unshared_columns = set(train.columns) ^ set(test.columns)
    train = train.drop(*unshared_columns - {TARGET})
    test = test.drop(*unshared_columns, TARGET)
    return with_split(train, TRAIN).unionByName(
        with_split(test, TEST), allowMissingColumns=True
    )


class Warehouse:
    """A directory that stores each table as ``NAME.parquet`` or ``NAME.csv``.

    If ``quarantine`` is set, CSV records with too many cells are written there, per table, instead of failing the job.
    """

    def __init__(
        self, spark: SparkSession, folder: str, quarantine: str | None = None
    ) -> None:
        self.spark = apply_defaults(spark)
        self.folder = str(folder).rstrip("/")
        self.quarantine = quarantine

    def path(self, *names: str) -> str:
        """Return the first existing path for a table's candidate names, defaulting to the first Parquet path."""
        paths = [
            f"{self.folder}/{name}.{extension}"
            for name in names
            for extension in ("parquet", "csv")
        ]
        return next((path for path in paths if exists(self.spark, path)), paths[0])

    def table(self, *names: str) -> DataFrame:
        return read_table(
            self.spark,
            self.path(*names),
            self.quarantine and f"{self.quarantine}/{names[0]}",
        )

    @cached_property
    def train(self) -> DataFrame:
        return self.table("train_slots", "train")

    @cached_property
    def test(self) -> DataFrame:
        return self.table("test_slots", "test")

    @cached_property
    def layouts(self) -> DataFrame:
        return require_unique_key(self.table("layout_info"), LAYOUT)

    @property
    def layouts_if_any(self) -> DataFrame | None:
        return self.layouts if exists(self.spark, self.path("layout_info")) else None

    @cached_property
    def slots(self) -> DataFrame:
        return union_splits(self.train, self.test)
