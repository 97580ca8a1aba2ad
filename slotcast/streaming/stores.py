"""Incrementally maintained materialized views over each slot's latest message.

A correction can move a slot to a different scenario or window, and Spark's streaming aggregations do not support
retractions. The current slots are therefore stored by ID, with each change recording both the new and the old row.
``Totals`` adds the new row and retracts the old one. A ``View``, whose rows depend on neighbouring rows, recomputes
the groups of both. Every step reads only the key ranges affected by the batch.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from slotcast.functions.sql import with_columns
from slotcast.operators.lookup import create_local_table
from slotcast.operators.retractable import SIGN, RetractableMax, RetractableMoments
from slotcast.schema import FEED_SCHEMA, ID, SCENARIO
from slotcast.storage import checkpoint_with_metric
from slotcast.streaming.sources import MESSAGE_ID, RECENCY_COLUMNS
from slotcast.streaming.upsert_table import REMOVED, UpsertTable, get_latest_records


@dataclass(frozen=True, kw_only=True)
class Grouping(ABC):
    """Defines how slots are grouped and which of their ``columns`` are stored.

    ``assign`` returns one row per slot and group it belongs to, including the ``groups`` key columns.
    ``locality`` is an integer SQL expression over ``groups`` that co-locates groups that are updated together.
    """

    columns: Sequence[str]
    groups: Sequence[str]
    assign: Callable[[DataFrame], DataFrame]
    locality: str = SCENARIO
    source_schema: str = FEED_SCHEMA

    @abstractmethod
    def store(self, spark: SparkSession, folder: str) -> SlotStore:
        """Open a new or existing store in ``folder``."""


@dataclass(frozen=True, kw_only=True)
class View(Grouping):
    """A table keyed by ``keys``. ``compute`` derives its rows from the slots of any set of complete groups."""

    keys: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]

    def store(self, spark: SparkSession, folder: str) -> StoredView:
        return StoredView(spark, self, folder)


@dataclass(frozen=True, kw_only=True)
class Totals(Grouping):
    """A table with one row per group with non-empty ``moments``. ``results`` maps columns to SQL over the aggregates."""

    moments: RetractableMoments
    results: Mapping[str, str]
    maximum: RetractableMax | None = None

    def store(self, spark: SparkSession, folder: str) -> StoredTotals:
        return StoredTotals(spark, self, folder)


class SlotStore(ABC):
    """Stores the current slots and a derived ``table`` that lags them by at most one version."""

    table: UpsertTable

    def __init__(self, spark: SparkSession, grouping: Grouping, folder: str) -> None:
        empty_slots = create_local_table(spark, [], grouping.source_schema).select(
            ID, *RECENCY_COLUMNS, *grouping.columns
        )
        self.slots = UpsertTable(spark, f"{folder}/slots", [ID], empty_slots.schema, ID)
        self._assign = grouping.assign
        self._no_members = grouping.assign(empty_slots)

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, messages: DataFrame) -> None:
        """Upsert messages in any order. This is idempotent, even after an interrupted run."""
        version = self._catch_up()
        self.slots.commit(self._changed_slots(messages), version + 1)
        self._carry(self._assign(self.slots.last_changes()), version + 1)

    @abstractmethod
    def _carry(self, changes: DataFrame, version: int) -> None:
        """Propagate new and ``REMOVED`` group members to the derived table."""

    def _catch_up(self) -> int:
        """Recover a batch that was committed to the slots but not the table, and return their common version."""
        slots_version = self.slots.version
        table_version = self.table.version
        if table_version == slots_version - 1:
            self._carry(self._assign(self.slots.last_changes()), slots_version)
        elif table_version != slots_version:
            raise ValueError(
                f"{self.table.path} was not kept from the slots in {self.slots.path}"
            )
        return slots_version

    def _changed_slots(self, messages: DataFrame) -> DataFrame:
        columns = self.slots.schema.names
        incoming_df = messages.selectExpr(*columns, "false AS stored")
        existing_df = self.slots.history_of(incoming_df.select(ID))
        slot_sql = f"struct({', '.join(columns)})"
        recency_sql = f"struct({', '.join(RECENCY_COLUMNS)})"
        return (
            incoming_df.union(existing_df.selectExpr(*columns, "true AS stored"))
            .groupBy(ID)
            .agg(
                expr(f"max_by({slot_sql}, {recency_sql}) AS new"),
                expr(f"max_by({slot_sql}, if(stored, {recency_sql}, NULL)) AS old"),
            )
            .where(f"NOT (new.{MESSAGE_ID} <=> old.{MESSAGE_ID})")
            .selectExpr("posexplode(array_compact(array(new, old))) AS (age, slot)")
            .selectExpr("slot.*", f"age > 0 AS {REMOVED}")
        )


class StoredView(SlotStore):
    """Stores a second copy of the slots, keyed by group, and recomputes each group affected by a batch."""

    def __init__(self, spark: SparkSession, view: View, folder: str) -> None:
        super().__init__(spark, view, folder)
        self.view, empty_members = view, self._no_members
        self.members = UpsertTable(
            spark,
            f"{folder}/members",
            [*view.groups, ID],
            empty_members.schema,
            view.locality,
        )
        partition_expr = ID if ID in view.keys else view.locality
        self.table = UpsertTable(
            spark,
            f"{folder}/table",
            view.keys,
            view.compute(empty_members).schema,
            partition_expr,
        )

    def _carry(self, changes: DataFrame, version: int) -> None:
        self.members.commit(changes, version)
        members = get_latest_records(
            self.members.history_of(changes.select(*self.view.groups)),
            self.members.keys,
        )
        tombstones = changes.where(REMOVED).select(*self.view.keys, REMOVED).distinct()
        self.table.commit(
            self.view.compute(members).unionByName(
                tombstones, allowMissingColumns=True
            ),
            version,
        )


class StoredTotals(SlotStore):
    """Stores per-group aggregates and reads one aggregate row for each group affected by a batch.

    A group's other slots are rescanned only if retractions exhaust the buffered candidates for its maximum.
    """

    def __init__(self, spark: SparkSession, totals: Totals, folder: str) -> None:
        super().__init__(spark, totals, folder)
        self.totals = totals
        schema = with_columns(self._merge(self._no_members, "1"), totals.results).schema
        self.table = UpsertTable(
            spark, f"{folder}/totals", totals.groups, schema, totals.locality
        )

    def read(self) -> DataFrame:
        return self.table.read(list(self.totals.results))

    def _carry(self, changes: DataFrame, version: int) -> None:
        group_cols = self.totals.groups
        state_df = get_latest_records(
            self.table.history_of(changes.select(*group_cols)), group_cols
        )
        merged_df = self._merge(changes, f"if({REMOVED}, -1, 1)", state_df)
        if self.totals.maximum:
            merged_df = self._refilled(merged_df)
        self.table.commit(
            with_columns(
                merged_df, {**self.totals.results, REMOVED: "size(moments) = 0"}
            ),
            version,
        )

    def _merge(
        self, members: DataFrame, sign_sql: str, state_df: DataFrame | None = None
    ) -> DataFrame:
        totals = self.totals
        merge_args = with_columns(members, {SIGN: sign_sql}), totals.groups, state_df
        merged_df = totals.moments.merge(*merge_args)
        return (
            merged_df.join(
                totals.maximum.merge(*merge_args), list(totals.groups), "left"
            )
            if totals.maximum
            else merged_df
        )

    def _refilled(self, merged_df: DataFrame) -> DataFrame:
        group_cols = list(self.totals.groups)
        is_exhausted = f"({RetractableMax.EXHAUSTED} AND size(moments) > 0)"
        merged_df, n_exhausted = checkpoint_with_metric(
            merged_df, f"count_if{is_exhausted}"
        )
        if not n_exhausted:
            return merged_df
        # A slot that leaves a group gets a tombstone there, so the group's own history determines its members.
        history = self._assign(self.slots.history()).join(
            merged_df.where(is_exhausted), group_cols, "left_semi"
        )
        return merged_df.where(f"{is_exhausted} IS NOT TRUE").union(
            self._merge(get_latest_records(history, [*group_cols, ID]), "1")
        )
