"""Upserts on plain Parquet, with a cost that scales with the size of the change rather than the table."""

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx
from pyspark.sql.types import StructType

from slotcast.storage import OwnedFolders, get_folder_sizes, read_json, write_json

REMOVED = "_removed"
NO_VERSION = -1

RANGE_BYTES_SETTING = "spark.slotcast.rangeBytes"
DEFAULT_RANGE_BYTES = 64 * 2**20

_VERSION = "_version"
_FOLDERS_PER_RANGE = 8
_LOWEST = -(2**63)


class _KeyRange(NamedTuple):
    """A partition from ``low`` up to the next range, with its directories and its current and last compacted byte size."""

    low: int
    folders: list[str]
    size: int = 0
    compact_size: int = 0


@dataclass(frozen=True)
class UpsertTable:
    """A keyed table that is range-partitioned by ``locality``, an integer SQL expression over the keys.

    A commit adds a directory to each affected range. Ranges with many directories are compacted independently and
    split when they grow large, so the cost of reading or rewriting one does not depend on the table size. Commits
    are atomic: the manifest is written last and alternates between two files, so an interrupted commit is safe.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType
    locality: str
    _written: OwnedFolders = field(default_factory=OwnedFolders, compare=False)

    @property
    def version(self) -> int:
        return self._manifest()["version"]

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the current snapshot, optionally only its keys and ``columns``. It is valid until the second commit from now."""
        output_cols = self.schema.names if columns is None else [*self.keys, *columns]
        return get_latest_records(
            self.history().select(*output_cols, REMOVED, _VERSION), self.keys
        ).select(*output_cols)

    def history(self) -> DataFrame:
        """Return all stored row versions, as input for ``get_latest_records``."""
        return self._scan(_list_folders(self._manifest()["ranges"]))

    def history_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the row versions matching ``keys_df``, as input for ``get_latest_records``. Other ranges are pruned."""
        ranges = self._manifest()["ranges"]
        if len(ranges) > 1:
            lower_bounds = {
                low
                for [low] in keys_df.selectExpr(self._low_end(ranges))
                .distinct()
                .collect()
            }
            ranges = [
                key_range for key_range in ranges if key_range.low in lower_bounds
            ]
        return self._scan(_list_folders(ranges)).join(
            keys_df.distinct(), keys_df.columns, "left_semi"
        )

    def last_changes(self) -> DataFrame:
        return self._scan(self._manifest()["changes"])

    def commit(self, changes: DataFrame, version: int) -> None:
        """Upsert ``changes`` under a higher version number. Rows with ``REMOVED`` set are tombstones that delete their key.

        The signature is compatible with ``foreachBatch``, and batches replayed after a restart are ignored.
        """
        previous_manifest = self._manifest()
        if version <= previous_manifest["version"]:
            # Upstream stateful operators commit their state only if the batch is fully consumed.
            changes.write.format("noop").mode("append").save()
            return
        ranges, new_dirs = self._append(changes, previous_manifest["ranges"], version)
        manifest = {
            "version": version,
            "turn": 1 - previous_manifest["turn"],
            "changes": new_dirs,
        }
        manifest["ranges"] = self._compact(ranges, version)
        write_json(
            self.spark, f"{self.path}/manifest-{manifest['turn']}.json", manifest
        )
        live_dirs = [
            name
            for m in (previous_manifest, manifest)
            for name in (*m["changes"], *_list_folders(m["ranges"]))
        ]
        self._written.remove_all_but(
            self.spark, [f"{self.path}/{name}" for name in live_dirs]
        )

    def _compact(self, ranges: list[_KeyRange], version: int) -> list[_KeyRange]:
        target_bytes = int(
            self.spark.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES))
        )
        to_compact = {
            r.low: r
            for r in ranges
            if len(r.folders) >= _FOLDERS_PER_RANGE
            or r.size > 2 * max(target_bytes, r.compact_size)
        }
        if not to_compact:
            return ranges
        lower_bounds = set(to_compact)
        to_split = [r for r in to_compact.values() if r.size > 2 * target_bytes]
        if to_split:
            n_splits = math.ceil(sum(r.size for r in to_split) / target_bytes)
            split_points = percentile_approx(
                expr(self.locality),
                [i / n_splits for i in range(1, n_splits)],
                100 * n_splits,
            )
            lower_bounds.update(
                self._scan(_list_folders(to_split)).select(split_points).first()[0]
                or ()
            )
        new_ranges = sorted(
            [
                *(r for r in ranges if r.low not in to_compact),
                *(_KeyRange(low, []) for low in lower_bounds),
            ]
        )
        compacted, _ = self._append(
            get_latest_records(
                self._scan(_list_folders(to_compact.values())), self.keys
            ),
            new_ranges,
            version,
        )
        return [
            r._replace(compact_size=r.size) if r.low in lower_bounds else r
            for r in compacted
        ]

    def _append(
        self, df: DataFrame, ranges: list[_KeyRange], version: int
    ) -> tuple[list[_KeyRange], list[str]]:
        """Write ``df`` to one new directory per affected range. Return the updated ranges and the new directories."""
        removed_sql = f"{REMOVED} IS TRUE" if REMOVED in df.columns else "false"
        metadata_exprs = (
            f"{removed_sql} AS {REMOVED}",
            f"{version}L AS {_VERSION}",
            f"{self._low_end(ranges)} AS low",
        )
        versioned_df = df.selectExpr(*self.schema.names, *metadata_exprs)
        batch_dir = f"{version}-{uuid.uuid4().hex}"
        output_df = (
            versioned_df.hint("rebalance", "low") if len(ranges) > 1 else versioned_df
        )
        output_df.write.partitionBy("low").parquet(f"{self.path}/{batch_dir}")
        sizes = {
            f"{batch_dir}/{name}": size
            for name, size in get_folder_sizes(
                self.spark, f"{self.path}/{batch_dir}"
            ).items()
        }
        self._written.add(f"{self.path}/{name}" for name in (batch_dir, *sizes))
        updated_ranges = [
            (
                r._replace(folders=[*r.folders, name], size=r.size + sizes[name])
                if name in sizes
                else r
            )
            for r, name in ((r, f"{batch_dir}/low={r.low}") for r in ranges)
        ]
        return updated_ranges, list(sizes)

    def _low_end(self, ranges: list[_KeyRange]) -> str:
        """Return a SQL expression that finds the lower bound of a row's range by binary search."""
        bounds_sql = f"from_json('{json.dumps([key_range.low for key_range in ranges])}', 'array<bigint>')"
        strides_sql = ", ".join(
            str(2**power) for power in reversed(range(len(ranges).bit_length()))
        )
        step_sql = (
            f"if(get({bounds_sql}, n + stride) <= {self.locality}, n + stride, n)"
        )
        return f"{bounds_sql}[aggregate(array({strides_sql}), 0, (n, stride) -> {step_sql})]"

    def _manifest(self) -> dict:
        empty_manifest = {
            "version": NO_VERSION,
            "turn": 1,
            "changes": [],
            "ranges": [(_LOWEST, [])],
        }
        manifests = (
            read_json(self.spark, f"{self.path}/manifest-{index}.json")
            or empty_manifest
            for index in (0, 1)
        )
        latest_manifest = max(manifests, key=lambda manifest: manifest["version"])
        return latest_manifest | {
            "ranges": [_KeyRange(*entry) for entry in latest_manifest["ranges"]]
        }

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add(REMOVED, "boolean").add(_VERSION, "long")
        )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )


def get_latest_records(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record per key, excluding deleted keys. Within a version, an upsert overrides a tombstone."""
    value_cols = [name for name in history.columns if name not in (*keys, _VERSION)]
    latest_record = expr(
        f"max_by(struct({', '.join(value_cols)}), {_VERSION} * 2 + int(NOT {REMOVED})) AS last"
    )
    return (
        history.groupBy(*keys)
        .agg(latest_record)
        .select(*keys, "last.*")
        .where(f"NOT {REMOVED}")
        .drop(REMOVED)
    )


def _list_folders(ranges: Sequence[_KeyRange]) -> list[str]:
    return [name for key_range in ranges for name in key_range.folders]
