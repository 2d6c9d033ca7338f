"""CDC table specifications that drive decoding, storage and state management."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# CDC metadata columns that follow the source columns in every raw table.
METADATA_COLUMNS = {
    "_op": STRING,
    "_event_ts": TIMESTAMP,
    "_source_ts": TIMESTAMP,
    "_source_lsn": BIGINT,
    "_deleted": BOOLEAN,
}

# The operation codes in `_op`.
INSERT = "c"
SNAPSHOT = "r"
UPDATE = "u"
DELETE = "d"


def build_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable fields from a mapping of column names to types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A source table's name, CDC topic, columns and primary key."""

    name: str
    topic: str
    columns: Mapping[str, DataType]
    keys: tuple[str, ...] = ("id",)

    def __str__(self) -> str:
        return self.name

    @property
    def raw_name(self) -> str:
        return f"{self.name}_raw"

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.keys]

    @property
    def schema(self) -> StructType:
        return build_schema(self.columns)

    @property
    def raw_schema(self) -> StructType:
        return build_schema({**self.columns, **METADATA_COLUMNS})
