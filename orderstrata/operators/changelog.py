"""Change data capture (CDC) operators for tables represented as a snapshot plus a changelog.

Each change has a log position ``seq`` and an ``op``: ``d`` deletes the key, and any other op upserts the full row.
Changes to a key are ordered by ``seq`` alone. They may arrive out of order or more than once, and commit times
are not necessarily monotonic in ``seq``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.functions.times import timestamp
from orderstrata.operators.ordered import (
    OrderedGroups,
    first_per_key,
    adjacent_row,
    min_value,
)
from orderstrata.operators.unions import empty_dataframe
from orderstrata.schemas import TableSpec
from orderstrata.session import materialized


def is_delete() -> Column:
    return F.expr("op = 'd'")


def latest_by_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, including deletes."""
    return first_per_key(changes, keys, F.desc("seq"))


def first_inserts(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest insert for each key."""
    return first_per_key(changes.filter("op = 'c'"), keys, "seq")


def get_arrival_dates(changes: DataFrame) -> list[date]:
    """Return the sorted distinct arrival dates. There is at most one row per day, so collecting is safe."""
    return sorted(
        day for (day,) in changes.select(F.to_date("arrival_time")).distinct().collect()
    )


def get_dedup_keys(df: DataFrame) -> list[str]:
    """Return the deduplication keys. Keyed logs need ``record_key`` because all snapshot records have ``seq`` 0."""
    return ["seq", "record_key"] if "record_key" in df.columns else ["seq"]


def deduplicate(df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of each change or record."""
    return first_per_key(df, get_dedup_keys(df), "seq")


def compact(changes: DataFrame, keys: Sequence[str], cutoff: datetime) -> DataFrame:
    """Keep all distinct changes at or after ``cutoff``, plus the latest earlier change for each key.

    Deletes are retained as tombstones. Otherwise, the snapshot or a late-arriving change would restore the key.
    """
    is_old = F.col("change_time") < timestamp(cutoff)
    return latest_by_key(changes.filter(is_old), keys).unionByName(
        deduplicate(changes.filter(~is_old))
    )


def group_in_log_order(changes: DataFrame, keys: Sequence[str]) -> OrderedGroups:
    """Group changes by key for window scans that run in ``seq`` order and drop duplicates."""
    return OrderedGroups(changes, keys, "seq", drop_copies=True)


def merge_unchanged_versions(
    groups: OrderedGroups, versions: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Collapse each run of consecutive versions with equal ``tracked_columns`` into its first version.

    Adds ``ended_time``: the change time of the key's next run, or null for the last run.
    """
    with_previous = groups.before(versions, _previous=adjacent_row(*tracked_columns))
    run_starts = with_previous.filter(
        ~F.equal_null("_previous", F.struct(*tracked_columns))
    ).drop("_previous")
    with_next = groups.after(run_starts, _next=adjacent_row("change_time"))
    return with_next.withColumn("ended_time", F.expr("_next.change_time")).drop("_next")


@dataclass(frozen=True)
class ChangingTable:
    """A table snapshot and its subsequent changes. In streaming jobs, ``changes`` is a streaming DataFrame."""

    spec: TableSpec
    snapshot: DataFrame
    changes: DataFrame

    @classmethod
    def without_snapshot(cls, spec: TableSpec, changes: DataFrame) -> "ChangingTable":
        return cls(spec, empty_dataframe(changes.sparkSession, spec.schema), changes)

    def snapshot_versions(self) -> DataFrame:
        """Return snapshot rows as changes that precede all others: ``seq`` 0, op ``r`` and a null change time."""
        return self.snapshot.selectExpr(
            "0L AS seq",
            "'r' AS op",
            "CAST(NULL AS TIMESTAMP_NTZ) AS change_time",
            *self.spec.columns
        )

    def change_versions(self) -> DataFrame:
        return self.changes.selectExpr("seq", "op", "change_time", *self.spec.columns)

    def versions(self) -> DataFrame:
        """Return every version of every key, including duplicate deliveries."""
        return self.snapshot_versions().unionByName(self.change_versions())

    def until(self, as_of: datetime) -> "ChangingTable":
        """Return the table with only the changes committed at or before ``as_of``."""
        return replace(
            self, changes=self.changes.filter(F.col("change_time") <= timestamp(as_of))
        )

    def current(self, predicate: Column | None = None) -> DataFrame:
        """Apply all changes and return the rows matching ``predicate``, each with the ``seq`` of its latest version.

        The predicate is pushed down to the snapshot scan. It cannot be pushed down to the changes, because a
        non-matching change still supersedes earlier versions.
        """
        if predicate is not None:
            return (
                replace(self, snapshot=self.snapshot.filter(predicate))
                .current()
                .filter(predicate)
            )
        # Joins would infer this filter on only some branches of the plan, which prevents shuffle reuse.
        keyed_versions = self.versions().filter(F.isnotnull(self.spec.id))
        return latest_by_key(keyed_versions, self.spec.key).filter(~is_delete())

    def current_of_few(self, predicate: Column) -> DataFrame:
        """Like ``current``, for a selective predicate such as one date. Only changes to matching keys are shuffled."""
        ids = materialized(
            self.versions().filter(predicate).select(self.spec.id).distinct()
        )
        return replace(
            self, changes=self.changes.join(ids, self.spec.id, "left_semi")
        ).current(predicate)

    def replayed(self, predicate: Column | None = None) -> DataFrame:
        """Replay the log ignoring deletes, and return each key's latest version that matches ``predicate``."""
        upserts = self.versions().filter(~is_delete())
        return latest_by_key(
            upserts if predicate is None else upserts.filter(predicate), self.spec.key
        )

    def validity(self) -> DataFrame:
        """Return every version that was ever current, with its validity interval ``[valid_from, valid_to)``.

        A null bound means unbounded. A version expires as soon as any later version is committed, so versions
        superseded before their own commit time are excluded.
        """
        return (
            group_in_log_order(self.changes, self.spec.key)
            .after(self.versions(), valid_to=min_value("change_time"))
            .withColumnRenamed("change_time", "valid_from")
            .filter(~is_delete())
            .filter("coalesce(valid_from < valid_to, true)")
        )
