"""Slot ingestion and pre-training data validation."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.sql import double_array
from slotcast.plans.validation import audit_unseen_keys, validate_slots
from slotcast.schema import MEASURES, SLOT_KEYS, TARGET
from slotcast.sources.slot_exports import (
    audit_exports,
    infer_export_schema,
    ingest_exports,
)
from slotcast.sources.tables import Warehouse
from slotcast.storage import new_temp_path


def csv_slot_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw exports into a typed slot table and a quarantine, and return the slots with source file and line."""
    files = Warehouse(spark, data_dir).table("slot_files")
    slots = ingest_exports(files, output_dir or new_temp_path(spark, "csv_slot_ingest"))
    return slots.selectExpr(
        *SLOT_KEYS,
        f"{double_array(MEASURES)} AS measures",
        TARGET,
        "file_name",
        "line_no",
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw export's valid and rejected lines by reason, and compare its header with the slot schema."""
    return audit_exports(Warehouse(spark, data_dir).table("slot_files"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in the raw exports, using all of their lines."""
    return infer_export_schema(Warehouse(spark, data_dir).table("slot_files"))


def slot_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the slots and scenarios that violate each validation rule, per split. Raises on null or duplicate keys."""
    tables = Warehouse(spark, data_dir)
    return validate_slots(tables.train, tables.test, tables.layouts)


def unseen_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test layouts and scenarios that are unseen in training and so fall back to default values."""
    tables = Warehouse(spark, data_dir)
    return audit_unseen_keys(tables.train, tables.test, tables.layouts)
