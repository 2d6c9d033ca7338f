"""Skew-aware ordered windows that split hot keys across tasks.

`Window.partitionBy(key)` sends all the rows of a key to one task. A `Timeline` range-partitions hot
keys into segments, runs the window per segment, and merges in the aggregates of the preceding
segments. Lags, running totals, row numbers and as-of joins are all expressed as such mergeable
aggregates. Without hot keys the plan is a plain window.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rowtide.functions.folds import MAX, MIN, SUM, MergeableAggregate
from rowtide.operators.frames import join_null_safe, union_all
from rowtide.operators.skew import find_hot_keys, composite_sort_key
from rowtide.operators.versions import deduplicate_history
from rowtide.specs import TableSpec

AggregateSpecs = Mapping[str, tuple[MergeableAggregate, Column]]


class Timeline:
    """A skew-aware window partitioned by `keys` and sorted by `order`, nulls first.

    `outline` is sampled to choose the segment boundaries. It needs the key and order columns, with
    roughly the same distribution as the DataFrames to be scanned, and should be cheap to read.
    """

    def __init__(
        self,
        outline: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        min_share: int | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._hot = find_hot_keys(outline, keys, order, min_share)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key if no key is hot, so an aggregation and the scan share one shuffle.

        Use only when `outline` covers every row of `df`.
        """
        return df if self._hot else df.repartition(*self.keys)

    def scan(
        self,
        df: DataFrame,
        before: AggregateSpecs | None = None,
        after: AggregateSpecs | None = None,
    ) -> DataFrame:
        """Add running aggregates over the key's rows strictly before or after each row."""
        agg_specs = [
            (name, *agg_spec, F.asc) for name, agg_spec in (before or {}).items()
        ]
        agg_specs += [
            (name, *agg_spec, F.desc) for name, agg_spec in (after or {}).items()
        ]
        partition_cols = self.keys
        if self._hot:
            df = df.withColumn("_segment", self._segment(df))
            partition_cols = [*self.keys, "_segment"]
        local_aggs = {
            name: agg.aggregate(value).over(
                _preceding_rows_window(partition_cols, self.order, direction)
            )
            for name, agg, value, direction in agg_specs
        }
        if not self._hot:
            return df.withColumns(local_aggs)

        segment_totals = (
            df.filter(self._hot.holds(self.keys))
            .groupBy(*partition_cols)
            .agg(
                *(agg.aggregate(value).alias(name) for name, agg, value, _ in agg_specs)
            )
        )
        prefix_aggs = {
            f"_carried_{name}": agg.aggregate(F.col(name)).over(
                _preceding_rows_window(self.keys, ["_segment"], direction)
            )
            for name, agg, _, direction in agg_specs
        }
        # Safe to broadcast: there is one row per segment, and the number of segments is capped.
        prefix_df = F.broadcast(
            segment_totals.withColumns(prefix_aggs).drop(*local_aggs)
        )
        merged_aggs = {
            name: agg.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, agg, _, _ in agg_specs
        }
        joined = join_null_safe(
            df.withColumns(local_aggs), prefix_df, partition_cols, "left"
        )
        return joined.withColumns(merged_aggs).drop("_segment", *prefix_aggs)

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `previous`, a struct of the lagged order columns and `columns`; null on a key's first row."""
        return self.scan(
            df, before={"previous": (MAX, F.struct(*self.order, *columns))}
        )

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number per key, as a bigint."""
        counted = self.scan(df, before={name: (SUM, F.lit(1))})
        return counted.withColumn(name, F.coalesce(name, F.lit(0)) + 1)

    def _segment(self, df: DataFrame) -> Column:
        """For a hot key, count the segment boundaries at or below the row using binary search."""
        sort_key = composite_sort_key(self.keys, self.order)
        sort_key_type = df.select(sort_key).schema[0].dataType
        boundaries = F.from_json(
            F.lit(json.dumps(self._hot.cuts)), ArrayType(sort_key_type)
        )
        strides = [
            2**power for power in reversed(range(len(self._hot.cuts).bit_length()))
        ]

        def advance(index: Column, stride: Column) -> Column:
            can_advance = F.try_element_at(boundaries, index + stride) <= sort_key
            return F.when(can_advance, index + stride).otherwise(index)

        return F.when(
            self._hot.holds(self.keys), F.aggregate(F.lit(strides), F.lit(0), advance)
        )


def _preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], direction
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def build_history_timeline(
    log: DataFrame, spec: TableSpec
) -> tuple[DataFrame, Timeline]:
    """Return the deduplicated history and a timeline that orders each key's changes by LSN."""
    timeline = Timeline(log, spec.keys, ["_source_lsn"])
    return deduplicate_history(timeline.gather(log), spec), timeline


def as_of_join(
    probes: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    position: str,
    value: str,
    probe_id: str,
    outlines: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Join each probe row to the maximum `value` of its key's versions at or before its `position`.

    Both DataFrames have `key` and `position`. They are unioned into one timeline, so a probe row
    matches at most one version. `probe_id` must be non-null; it sorts probes after versions at the
    same position and lets many probes at one position be split across segments. `outlines` are cheap
    sampling proxies for the two inputs; see `Timeline`. A null key or position matches nothing.
    """
    versions = versions.filter(F.col(key).isNotNull() & F.col(position).isNotNull())
    probes_proxy, versions_proxy = outlines or (probes, versions)
    sampling_df = union_all(
        [
            probes_proxy.select(key, position, probe_id),
            versions_proxy.select(key, position),
        ]
    )
    timeline = Timeline(sampling_df, [key], [position, probe_id])
    candidates = versions.groupBy(key, position).agg(F.max(value).alias("_offered"))
    merged = timeline.scan(
        union_all([probes, candidates]), before={value: (MAX, F.col("_offered"))}
    )
    return merged.filter(F.col(probe_id).isNotNull()).drop("_offered")


def build_validity_intervals(
    changes: DataFrame, timeline: Timeline, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 validity intervals over which `tracked_cols` are unchanged.

    An interval starts at a key's first row image, after a delete, or when a tracked value changes;
    it ends at the next interval or delete. Returns the starting changes with their `version`, from
    1 per key, and `ended_by`: the ending change's LSN and commit time, null if still open.
    """
    previous = F.col("previous")
    is_deleted = F.col("is_deleted")
    is_unchanged = F.struct(*tracked_cols) == F.struct(
        *(previous[name].alias(name) for name in tracked_cols)
    )
    boundary_changes = (
        timeline.with_previous(changes, "is_deleted", *tracked_cols)
        .filter(is_deleted | previous.isNull() | previous["is_deleted"] | ~is_unchanged)
        .drop("previous")
    )
    intervals = timeline.scan(
        boundary_changes,
        before={"version": (SUM, (~is_deleted).cast("bigint"))},
        after={"ended_by": (MIN, F.struct("_source_lsn", "_source_ts"))},
    )
    return intervals.filter(~is_deleted).withColumn(
        "version", F.coalesce("version", F.lit(0)) + 1
    )
