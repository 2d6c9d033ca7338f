"""DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.structs import named_struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0, 1, 1, 1).select(*null_cols).limit(0)


def create_labels_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a small DataFrame of literal rows, so reports can list labels that have no data."""
    structs = [
        named_struct(**{name: F.lit(value) for name, value in row.items()})
        for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Catalyst pushes a predicate below a projection by inlining the projected expression, once per
    reference. Predicates on generator output are not pushed down, so the columns are added
    through a single-row generator.
    """
    return df.select("*", F.inline(F.array(named_struct(**columns))))


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *conditions: Column,
) -> DataFrame:
    """Run an inner, left, semi or anti join on null-safe `join_keys` and any extra `conditions`."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_aliases), [*key_conditions, *conditions], how
    )
    return joined_df.drop(*right_aliases.values())


def explode_matching_labels(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with that label prepended, in a single pass."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    return df.select(F.explode(labels).alias(label_col), "*").filter(
        F.col(label_col).isNotNull()
    )
