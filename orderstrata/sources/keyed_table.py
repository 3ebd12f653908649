"""Merge-on-read upserts on plain Parquet.

A keyed table is a batch log whose batches hold at most one entry per key: the new row, or a tombstone marked
``is_deleted``. Reads take the latest entry per key, so write cost scales with batch size rather than table size.
When the changes since the initial load reach ``spark.orderstrata.maxChangeFolders`` folders, they are compacted into one.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.operators.changelog import latest_by_key
from orderstrata.operators.joins import null_safe_join
from orderstrata.operators.ordered import first_per_key
from orderstrata.operators.selection import RowFilter, make_id_filter
from orderstrata.operators.unions import union_all
from orderstrata.schemas import TableSpec
from orderstrata.session import cached
from orderstrata.sources import files
from orderstrata.sources.layouts import (
    PARTITION_COLUMN,
    PartitionLayout,
    PartitionedLog,
)
from orderstrata.sources.logs import INITIAL_LOAD, BatchLog, find_last_consecutive

MAX_CHANGE_FOLDERS_SETTING = "spark.orderstrata.maxChangeFolders"
DEFAULT_MAX_CHANGE_FOLDERS = 16

# Broadcasting the changed keys sends them through the driver on every read. That is only worthwhile while the
# stored changes fit within this many bytes, or this fraction of the base folder's size.
BROADCAST_BYTES = 1 << 19
BROADCAST_FRACTION = 0.02


class KeyedTable:
    """A stored table that supports one writer at a time. Batch numbers must be consecutive.

    The table is partitioned if a ``layout`` is given. When a row's layout column changes, a tombstone is written under
    the old value, so the rows for any value can be resolved from that value's entries alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        layout: PartitionLayout | None = None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.layout = layout
        self._rows_move = layout is not None and layout.column not in spec.key
        # Deduplication key: a newer entry supersedes an older one with the same values in these columns.
        self._place = [*spec.key, layout.column] if self._rows_move else list(spec.key)
        log_schema = spec.plus(
            "is_deleted has_moved" if self._rows_move else "is_deleted"
        ).schema
        self.log = (
            PartitionedLog(spark, path, log_schema, layout, spec.key)
            if layout
            else BatchLog(spark, path, log_schema)
        )

    def last_batch(self) -> int:
        return find_last_consecutive(self.log.has)

    def read(self, batch: int | None = None) -> DataFrame:
        """Read the table as of ``batch``, which defaults to the latest batch."""
        return self.lookup(lambda df: df, batch)

    def lookup(self, row_filter: RowFilter, batch: int | None = None) -> DataFrame:
        """Read the rows matching a filter on the key or layout column. The filter is applied during the scan.

        As long as the changes are small, the base folder (the oldest and largest) is only filtered, never sorted.
        """
        batch = self.last_batch() if batch is None else batch
        has_initial_load = batch >= INITIAL_LOAD and self.log.has(INITIAL_LOAD)
        folders = [
            self.log.folder(INITIAL_LOAD)
        ] * has_initial_load + self._change_folders(batch)
        entries = row_filter(self.log.scan(folders[:1]))
        if len(folders) > 1:
            changes = row_filter(self.log.scan(folders[1:]))
            latest_changes = (
                changes
                if len(folders) == 2
                else first_per_key(changes, self._place, F.desc("batch"))
            )
            if self._are_large(
                folders[1:],
                BROADCAST_FRACTION * files.get_folder_size(self.spark, folders[0]),
            ):
                changes = changes.hint("merge")
            entries = self._without(entries, changes, self._same_place()).unionByName(
                latest_changes
            )
        return entries.filter("NOT is_deleted").selectExpr(*self.spec.columns)

    def starts_with(self, batch: int) -> bool:
        """Return whether ``batch`` is the first batch, in which case there is no prior state to look up or correct."""
        return not self.log.has(batch - 1)

    def written(self, batch: int) -> DataFrame:
        """Return the entries written by ``batch``, one per key, including tombstones."""
        entries = self.log.read([batch]).filter(
            "NOT has_moved" if self._rows_move else "true"
        )
        return entries.selectExpr(*self.spec.columns, "is_deleted")

    def overwritten(self, batch: int) -> DataFrame:
        """Return the before images of the rows that ``batch`` updated or deleted."""
        return self.lookup(
            make_id_filter(self.written(batch).select(self.spec.id)), batch - 1
        )

    def changes(self, batch: int) -> DataFrame:
        """Return a batch's change data feed, with a ``change_type`` of insert, update_before, update_after or delete."""
        key = self.spec.key
        values = F.struct(*self.spec.value_columns)
        new_df = self.written(batch).select(
            *key, F.when(~F.col("is_deleted"), values).alias("new")
        )
        old_df = self.overwritten(batch).select(*key, values.alias("old"))
        images_expr = """inline(array(
            struct(nvl2(new, 'update_before', 'delete') AS change_type, old AS image),
            struct(nvl2(old, 'update_after', 'insert') AS change_type, new AS image)))"""
        joined = null_safe_join(new_df, old_df, key, "left").selectExpr(
            *key, images_expr
        )
        return joined.filter("image IS NOT NULL").select("change_type", *key, "image.*")

    def write(self, batch: int, entries: DataFrame) -> None:
        """Write entries with unique keys and compact if needed. A missing ``is_deleted`` column defaults to false."""
        if "is_deleted" not in entries.columns:
            entries = entries.withColumn("is_deleted", F.lit(False))
        if self._rows_move:
            self._publish_with_moves(
                batch,
                entries.selectExpr(
                    *self.spec.columns, "is_deleted", "false AS has_moved"
                ),
            )
        else:
            self.log.publish(batch, entries)
        folders = self._change_folders(batch)
        if len(folders) >= int(
            self.spark.conf.get(
                MAX_CHANGE_FOLDERS_SETTING, str(DEFAULT_MAX_CHANGE_FOLDERS)
            )
        ):
            compacted = first_per_key(
                self.log.scan(folders), self._place, F.desc("batch")
            )
            self.log.store(compacted, self.log.folder(batch, "folded"))

    def upsert(self, entries: DataFrame) -> None:
        """Write ``entries`` as the next batch. They must be idempotent, since a retry may write them twice."""
        self.write(self.last_batch() + 1, entries)

    def merge(self, batch: int, changes: DataFrame) -> None:
        """Apply changes to a table with a ``seq`` column. Handles duplicate, late and out-of-order changes."""
        self.write(batch, self.effective(batch, changes))

    def effective(self, batch: int, changes: DataFrame) -> DataFrame:
        """Return the latest change per key, unless its stored row or tombstone has an equal or higher ``seq``.

        Changes with a null key are ignored unless the table allows null keys.
        """
        if not self.spec.nullable_key:
            changes = changes.dropna(subset=list(self.spec.key))
        # The initial load has one row per key and precedes all changes.
        if batch == INITIAL_LOAD:
            return changes
        return self.unapplied(
            latest_by_key(changes, self.spec.key), batch - 1, among=changes
        )

    def unapplied(
        self, changes: DataFrame, batch: int, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the changes that are newer than the stored entry for their key as of ``batch``.

        ``among`` is an optional superset of ``changes`` that is cheaper to scan for the minimum ``seq``.
        """
        folders = self._change_folders(batch)
        if not folders:
            return changes
        # Sequence numbers increase over time, so this lower bound lets Parquet statistics skip all but recent files.
        min_seq = (changes if among is None else among).agg(F.min("seq")).first()[0]
        recent_entries = self.log.scan(folders).filter(F.col("seq") >= min_seq)
        if self._are_large(folders):
            if recent_entries.isEmpty():
                return changes
            recent_entries = recent_entries.hint("merge")
        return self._without(changes, recent_entries, "other.seq >= own.seq")

    def replace(self, batch: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the difference."""
        key = self.spec.key
        values = F.struct(*self.spec.value_columns)
        joined = null_safe_join(
            new_df.select(*key, values.alias("new")),
            old_df.select(*key, values.alias("old")),
            key,
            "full",
        )
        self.write(
            batch,
            joined.filter("new IS DISTINCT FROM old").selectExpr(
                *key, "new.*", "new IS NULL AS is_deleted"
            ),
        )

    def add(self, batch: int, deltas: DataFrame, is_empty: str = "false") -> None:
        """Add signed deltas to an aggregate table. Updated rows matching the SQL condition ``is_empty`` are deleted."""
        key = self.spec.key
        # Aggregate tables have one row per group rather than per fact, so a full scan is acceptable.
        combined = union_all(
            deltas.withColumn("_is_delta", F.lit(True)), self.read(batch - 1)
        )
        sum_exprs = [
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in self.spec.value_columns
        ]
        has_changed = " OR ".join(
            f"sum({name}) FILTER (WHERE _is_delta) <> 0"
            for name in self.spec.value_columns
        )
        totals = (
            combined.groupBy(*key)
            .agg(*sum_exprs, F.expr(f"{has_changed} AS _moved"))
            .filter("_moved")
        )
        self.write(batch, totals.withColumn("is_deleted", F.expr(is_empty)))

    def _publish_with_moves(self, batch: int, entries: DataFrame) -> None:
        if self.starts_with(batch) or self.log.has(batch):
            self.log.publish(batch, entries)
            return
        with cached(entries):
            previous_keys = self.lookup(
                make_id_filter(entries.select(self.spec.id)), batch - 1
            ).select(*self._place)
            stale_keys = null_safe_join(
                previous_keys,
                entries.select(*self._place).hint("merge"),
                self._place,
                "left_anti",
            )
            tombstones = stale_keys.selectExpr(
                "*", "true AS is_deleted", "true AS has_moved"
            )
            self.log.publish(batch, union_all(entries, tombstones))

    def _change_folders(self, last_batch: int) -> list[str]:
        """Return the folders holding the changes up to and including ``last_batch``, oldest first."""
        folders = []
        for batch in range(last_batch, INITIAL_LOAD, -1):
            if files.exists(
                self.spark, compacted_folder := self.log.folder(batch, "folded")
            ):
                return [compacted_folder, *folders]
            folders.insert(0, self.log.folder(batch))
        return folders

    def _are_large(self, folders: list[str], threshold_bytes: float = 0) -> bool:
        """Return whether the folders' total size exceeds both ``BROADCAST_BYTES`` and ``threshold_bytes``."""
        cumulative_sizes = accumulate(
            files.get_folder_size(self.spark, folder) for folder in folders
        )
        return any(
            size > max(BROADCAST_BYTES, threshold_bytes) for size in cumulative_sizes
        )

    def _same_place(self) -> str:
        """Build the layout join condition. It includes the partition column so partition filters propagate to both sides."""
        if self.layout is None:
            return "true"
        return f"own.{PARTITION_COLUMN} = other.{PARTITION_COLUMN} AND own.{self.layout.column} <=> other.{self.layout.column}"

    def _without(
        self, df: DataFrame, other_df: DataFrame, condition: str = "true"
    ) -> DataFrame:
        """Anti-join ``df`` (aliased ``own``) with ``other_df`` (aliased ``other``) on the key and the SQL condition."""
        equality_op = "<=>" if self.spec.nullable_key else "="
        key_condition = " AND ".join(
            f"own.{name} {equality_op} other.{name}" for name in self.spec.key
        )
        return df.alias("own").join(
            other_df.alias("other"),
            F.expr(f"{key_condition} AND {condition}"),
            "left_anti",
        )
