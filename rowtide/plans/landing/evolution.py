"""Schema evolution for the raw layer: add columns as they appear in the source."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from rowtide.functions.json_members import (
    json_type,
    members_of,
    build_json_object,
    value_text,
)
from rowtide.functions.text import normalize_text
from rowtide.operators import decode
from rowtide.operators.frames import with_computed_once
from rowtide.plans.landing.lake import Lake
from rowtide.runtime import cached
from rowtide.specs import BIGINT, BOOLEAN, STRING, TableSpec

RESCUED_COLUMN = "_rescued"
MAX_COLUMNS = 10_000
_COLUMN_NAME_PATTERN = r"^[A-Za-z][A-Za-z0-9_]*\z"


class EvolvingLake(Lake):
    """A `Lake` that preserves undeclared JSON fields through schema evolution.

    A field becomes a column in the first batch where it is non-null. Its type is inferred as
    bigint, double or boolean if all its values in that batch fit, and otherwise as string, with
    nested values stored as JSON. Column types never change and existing files are never rewritten.
    Fields with a type mismatch or an unusable name are stored as a JSON object in `_rescued`.

    A batch that would grow a table beyond `max_columns` raises an error and can be retried with a
    higher limit. Hitting the limit usually means a producer is using data values as field names.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        specs: Sequence[TableSpec],
        max_columns: int = MAX_COLUMNS,
    ):
        super().__init__(spark, folder, specs)
        self.max_columns = max_columns

    def _append(
        self, spec: TableSpec, classified: DataFrame, commit: str
    ) -> dict[str, int]:
        log = self.logs[spec]
        declared = [*spec.columns, *decode.METADATA_MEMBERS]
        undeclared = F.filter(
            members_of(F.col("msg_value").cast("string")),
            lambda member: ~member["name"].isin(declared)
            & (json_type(member) != "null"),
        )
        df = with_computed_once(
            decode.raw_rows(classified, spec, "msg_value"), _extra=undeclared
        )
        with cached(df.drop("msg_value")) as df:
            log.widen({RESCUED_COLUMN: STRING})
            log.widen(_infer_new_columns(df, log.schema.names, self.max_columns))
            base_columns = {*spec.raw_schema.names, RESCUED_COLUMN}
            added_columns = {
                field.name: field.dataType
                for field in log.schema
                if field.name not in base_columns
            }
            return log.append(_with_added_columns(df, added_columns), commit)


def _infer_new_columns(
    df: DataFrame, existing: Collection[str], limit: int
) -> dict[str, DataType]:
    """Infer new columns from undeclared JSON fields, deduplicating names case-insensitively."""
    member = F.col("member")
    name = member["name"]
    value_type = json_type(member)
    is_integer = F.when(
        value_type == "number", value_text(member).try_cast("bigint")
    ).isNotNull()
    candidates = (
        df.select(F.explode("_extra").alias("member"))
        .filter(
            name.rlike(_COLUMN_NAME_PATTERN)
            & ~normalize_text(name).isin([c.lower() for c in existing])
        )
        .groupBy(normalize_text(name))
        .agg(
            F.max(name).alias("name"),
            F.collect_set(F.when(is_integer, "integer").otherwise(value_type)).alias(
                "kinds"
            ),
        )
        .orderBy("name")
        .take(limit)
    )
    if candidates and len(existing) + len(candidates) > limit:
        raise ValueError(
            f"the new members would make a table over {limit} columns wide"
        )
    return {row["name"]: _narrowest_type(set(row["kinds"])) for row in candidates}


def _narrowest_type(value_types: set[str]) -> DataType:
    if value_types == {"integer"}:
        return BIGINT
    if value_types <= {"integer", "number"}:
        return DoubleType()
    return BOOLEAN if value_types == {"boolean"} else STRING


def _with_added_columns(
    df: DataFrame, added_columns: Mapping[str, DataType]
) -> DataFrame:
    extra_fields = F.col("_extra")
    json_by_name = F.map_from_arrays(
        extra_fields["name"], F.transform(extra_fields, value_text)
    )
    values = {
        name: _typed(F.col("_texts")[name], dtype)
        for name, dtype in added_columns.items()
    }
    name_exprs = (F.when(F.col(name).isNotNull(), name) for name in added_columns)
    parsed_names = F.array(*name_exprs).cast("array<string>")
    unparsed = F.filter(
        extra_fields, lambda member: F.array_position(parsed_names, member["name"]) == 0
    )
    rescued = F.nullif(build_json_object(unparsed["pair"]), F.lit("{}"))
    return (
        df.withColumn("_texts", json_by_name)
        .withColumns(values)
        .withColumn(RESCUED_COLUMN, rescued)
    )


def _typed(json: Column, dtype: DataType) -> Column:
    if dtype == STRING:
        return F.when(json.startswith('"'), F.get_json_object(json, "$")).otherwise(
            json
        )
    if dtype == BOOLEAN:
        return F.when(json.isin("true", "false"), json == "true")
    return json.try_cast(dtype)
