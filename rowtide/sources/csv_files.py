"""Write and read CSV exports that round-trip safely.

Strings are quoted, with quotes and backslashes escaped by a backslash. Nulls and empty strings are
both written as `""` and both read back as null.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, StructType

from rowtide.sources.files import Files

_EXPORT_FILE_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary|\..*\.crc")
_CSV_OPTIONS = {
    "header": "true",
    "escape": "\\",
    "charToEscapeQuoteEscaping": "\\",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, folder: str, quote_all: bool = True) -> None:
    """Write a flat DataFrame to `folder`, one file per partition, overwriting any previous export.

    Raises `FileExistsError` if the folder contains anything other than an export. `quote_all` can
    be disabled for data without free-text columns.
    """
    file_names = Files(df.sparkSession, folder).names(folder)
    if not all(_EXPORT_FILE_PATTERN.fullmatch(name) for name in file_names):
        raise FileExistsError(f"{folder} holds files that are not a CSV export")
    nested_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    if nested_columns:
        raise ValueError(
            f"CSV cannot hold the nested columns {nested_columns}; apply to_json to them"
        )
    writer = df.write.options(**_CSV_OPTIONS, quoteAll=quote_all)
    writer.mode("overwrite").csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export. A mismatched header or malformed value fails instead of producing nulls."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine="true", enforceSchema="false", mode="FAILFAST"
    )
    return reader.schema(schema).csv(folder)
