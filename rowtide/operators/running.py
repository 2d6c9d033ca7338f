"""Persisted aggregates that are updated incrementally from new rows.

Each update reads its input once, rewrites only the affected key ranges, and returns the per-key
changes. Passing those changes to a downstream aggregate keeps it current, including retractions.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.folds import MAX, MergeableAggregate
from rowtide.functions.structs import named_struct
from rowtide.operators.frames import union_all
from rowtide.operators.versions import (
    APPLY_DELETES,
    build_change_struct,
    filter_row_images,
    filter_valid_changes,
)
from rowtide.runtime import cached
from rowtide.sources.keyed_table import KeyedTable
from rowtide.specs import TableSpec


class RunningAggregate:
    """An incrementally maintained `groupBy(keys).agg(aggregates)`, persisted at `path`.

    A group is deleted from the table when `is_spent`, a predicate on its values, is true.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        aggregates: Mapping[str, MergeableAggregate],
        is_spent: Column | None = None,
    ):
        self.table = KeyedTable(spark, path, keys)
        self.folds = aggregates
        self.is_spent = is_spent

    def advance(self, df: DataFrame, commit_id: str | None = None) -> DataFrame:
        """Merge `df` into the aggregate. Returns the changed keys with `old` and `new` structs.

        Retrying the last update with the same `commit_id` is a no-op and returns the same result.
        """
        commit_id = commit_id or uuid.uuid4().hex
        written_df = self.table.written_by(commit_id)
        return self._transitions(
            self._save(df, commit_id) if written_df is None else written_df
        )

    def follow(
        self, source: "RunningAggregate", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Transform and merge the transitions of `source`'s last commit, unless already applied.

        Call this after each update of `source`, and also before it, in case the previous run
        stopped between the two commits.
        """
        commit_id = source.table.last_commit()
        if commit_id != self.table.last_commit():
            self.advance(
                transform(source._transitions(source.table.written_by(commit_id))),
                commit_id,
            )

    def _save(self, df: DataFrame, commit_id: str) -> DataFrame:
        table = self.table
        aggregated_df = self._folded(df)
        if not table.exists():
            return table.upsert(aggregated_df, commit_id)
        with cached(aggregated_df.select(*table.keys, *self.folds)) as batch_df:
            merged_df = self._folded(batch_df, table.around(batch_df))
            return table.upsert(merged_df.filter(self._is_changed()), commit_id)

    def _folded(self, df: DataFrame, *stored_dfs: DataFrame) -> DataFrame:
        keys = self.table.keys
        values = F.struct(*self.folds)
        new_df = df.select(
            *keys, *self.folds, F.when(F.lit(False), values).alias("_stored")
        )
        aggregated_df = (
            union_all(
                [
                    new_df,
                    *(
                        stored_df.withColumn("_stored", values)
                        for stored_df in stored_dfs
                    ),
                ]
            )
            .groupBy(*keys)
            .agg(
                *(
                    agg.aggregate(F.col(name)).alias(name)
                    for name, agg in self.folds.items()
                ),
                F.max("_stored").alias(KeyedTable.REPLACED),
            )
        )
        if self.is_spent is None:
            return aggregated_df
        return aggregated_df.withColumn(KeyedTable.REMOVED, self.is_spent)

    def _is_changed(self) -> Column:
        return ~F.struct(*self.folds).eqNullSafe(F.col(KeyedTable.REPLACED))

    def _transitions(self, written_df: DataFrame) -> DataFrame:
        old = F.col(KeyedTable.REPLACED).alias("old")
        new = F.struct(*self.folds).alias("new")
        return written_df.filter(self._is_changed()).select(*self.table.keys, old, new)


def to_signed_deltas(transitions_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Expand each non-null `old` into a row with `sign` -1, and each non-null `new` with 1."""
    deltas = F.array(
        named_struct(sign=F.lit(-1).cast("bigint"), _side=F.col("old")),
        named_struct(sign=F.lit(1).cast("bigint"), _side=F.col("new")),
    )
    non_null_df = transitions_df.select(*passthrough_cols, F.inline(deltas)).filter(
        F.col("_side").isNotNull()
    )
    return non_null_df.select(*passthrough_cols, "sign", "_side.*")


class Replica(RunningAggregate):
    """Persists the latest change per key, equivalent to a full rebuild from all merged changes.

    Delete markers are retained so that a late-arriving older update cannot restore a deleted row.
    With `deletes` set to "ignore", the replica holds cleaned rows instead. `columns` limits which
    columns are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        columns: Sequence[str] | None = None,
        deletes: str = APPLY_DELETES,
    ):
        super().__init__(spark, path, spec.keys, {"change": MAX})
        self.spec = spec
        self.deletes = deletes
        self._change = build_change_struct(spec, columns).alias("change")

    def reset(self, snapshot_df: DataFrame) -> None:
        """Overwrite the replica with a snapshot of raw rows, which must have unique keys."""
        self.table.replace(snapshot_df.select(*self.spec.keys, self._change))

    def merge(self, changes_df: DataFrame, commit_id: str | None = None) -> DataFrame:
        """Merge raw rows, which may be out of order or contain duplicates.

        Returns the changed keys with their `old` and `new` rows, null where absent or deleted.
        """
        applies_deletes = self.deletes == APPLY_DELETES
        valid_df = (
            filter_valid_changes(changes_df, self.spec)
            if applies_deletes
            else filter_row_images(changes_df)
        )
        return self.advance(valid_df.select(*self.spec.keys, self._change), commit_id)

    def _transitions(self, written_df: DataFrame) -> DataFrame:
        row_images = {
            side: F.when(~F.col(f"{side}.change.is_deleted"), F.col(f"{side}.change"))
            for side in ("old", "new")
        }
        return super()._transitions(written_df).withColumns(row_images)

    def last_changes(self) -> DataFrame:
        """Return the latest change for each key, including delete markers."""
        return self.table.read().select(*self.spec.keys, "change.*")

    def rows(self) -> DataFrame:
        return self.last_changes().filter(~F.col("is_deleted")).drop("is_deleted")
