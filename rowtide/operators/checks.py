"""Declarative data tests: not null, unique and relationships. A test passes with no violations."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.money import sum_or_zero
from rowtide.operators.frames import create_labels_df, union_all
from rowtide.operators.skew import find_hot_keys, lookup_join

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on one column of a named table. Subclass it to add a check type."""

    kind: ClassVar[str]
    table: str
    column: str

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.table}_{self.column}"

    @property
    def reads(self) -> set[str]:
        return {self.table}

    @abstractmethod
    def offending_rows(
        self, tables: Tables, outline: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows that violate the check.

        `outline` is a cheaper DataFrame with the same column, used to detect hot keys.
        """

    def failures(self, tables: Tables) -> DataFrame:
        """Return a DataFrame whose `failures` column sums to the check's failure count."""
        return self.offending_rows(tables).select(F.lit(1).alias("failures"))


@dataclass(frozen=True)
class NotNull(Check):
    kind = "not_null"

    def offending_rows(
        self, tables: Tables, outline: DataFrame | None = None
    ) -> DataFrame:
        return tables[self.table].filter(F.col(self.column).isNull())


class _ValueCheck(Check):
    """A check evaluated per distinct non-null value, after aggregating row counts."""

    @abstractmethod
    def offending_values(self, tables: Tables) -> DataFrame:
        """Return the values that violate the check, with their `row_count`."""

    def _value_counts(self, tables: Tables) -> DataFrame:
        non_null_df = tables[self.table].filter(F.col(self.column).isNotNull())
        return non_null_df.groupBy(self.column).agg(F.count("*").alias("row_count"))

    def offending_rows(
        self, tables: Tables, outline: DataFrame | None = None
    ) -> DataFrame:
        df = tables[self.table]
        hot_keys = find_hot_keys(df if outline is None else outline, [self.column])
        invalid_df = lookup_join(
            df, self.offending_values(tables), [self.column], "semi", hot_keys
        )
        return invalid_df.select(*df.columns)


@dataclass(frozen=True)
class Unique(_ValueCheck):
    """Uniqueness check. Each duplicated value counts as one failure; nulls are ignored."""

    kind = "unique"

    def offending_values(self, tables: Tables) -> DataFrame:
        return self._value_counts(tables).filter(F.col("row_count") > 1)

    def failures(self, tables: Tables) -> DataFrame:
        return self.offending_values(tables).select(F.lit(1).alias("failures"))


@dataclass(frozen=True)
class Relationship(_ValueCheck):
    """Referential integrity check. Each orphaned row with a non-null key counts as one failure."""

    kind = "relationships"
    parent: str
    parent_key: str = "id"

    @property
    def reads(self) -> set[str]:
        return {self.table, self.parent}

    def offending_values(self, tables: Tables) -> DataFrame:
        parent_keys_df = tables[self.parent].select(
            F.col(self.parent_key).alias(self.column)
        )
        return self._value_counts(tables).join(parent_keys_df, self.column, "anti")

    def failures(self, tables: Tables) -> DataFrame:
        return self.offending_values(tables).select(
            F.col("row_count").alias("failures")
        )


@dataclass(frozen=True)
class ForeignKey(Relationship):
    """A relationship declared as a foreign key in the source database."""

    kind = "foreign_key"


def count_failures(tables: Tables, checks: Sequence[Check]) -> list[int]:
    """Return the failure count of each check, computed in a single Spark action."""
    if not checks:
        return []
    failure_dfs = (
        check.failures(tables).withColumn("check", F.lit(i))
        for i, check in enumerate(checks)
    )
    counts = dict(
        union_all(failure_dfs).groupBy("check").agg(F.sum("failures")).collect()
    )
    return [counts.get(i, 0) for i in range(len(checks))]


def quality_report(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check: `model`, `column_name`, `test`, `failures` and `status`."""
    labels = [
        {"model": check.table, "column_name": check.column, "test": check.kind}
        for check in checks
    ]
    failure_dfs = (
        check.failures(tables).withColumns(
            {name: F.lit(value) for name, value in label.items()}
        )
        for check, label in zip(checks, labels)
    )
    return (
        union_all([create_labels_df(spark, labels), *failure_dfs])
        .groupBy("model", "column_name", "test")
        .agg(sum_or_zero("failures").alias("failures"))
        .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    )
