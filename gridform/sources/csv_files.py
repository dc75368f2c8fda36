"""Spreadsheet-compatible CSV I/O: UTF-8, a header row, doubled quotes and empty fields for null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from gridform.functions.durations import parse_duration
from gridform.functions.numbers import parse_integer
from gridform.sources.schemas import Schema, to_ddl

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Each file's header must match the schema.
READ_OPTIONS = {**_DIALECT, "enforceSchema": False}


def write_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write one CSV file with a header per partition, preserving row order within each."""
    df.write.mode(mode).options(**_DIALECT, emptyValue="", lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: Schema, check_header: bool = True
) -> DataFrame:
    """Read files written by ``write_csv``, failing on any value that does not match the schema."""
    reader = spark.read.schema(to_ddl(schema)).options(**READ_OPTIONS, multiLine=True)
    return reader.csv(
        path, lineSep="\n", mode="FAILFAST", enforceSchema=not check_header
    )


def parse_csv_field(field: Column, data_type: str) -> Column:
    """Parse a field from an external CSV file as ``data_type``, returning null if it is invalid.

    Integers may be formatted as ``3.0``, and microsecond durations as ``0 days 00:01:31.207000``.
    """
    parse_attempts = [field.try_cast(data_type)]
    if data_type in ("int", "bigint"):
        parse_attempts.append(parse_integer(field, data_type))
    if data_type == "bigint":
        parse_attempts.append(parse_duration(field, signed=True))
    return coalesce(*parse_attempts)
