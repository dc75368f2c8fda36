"""Locate an input table, validate its columns and read it with its declared schema."""

import operator
from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import DataStreamReader

from gridform.operators.indexing import add_row_index
from gridform.sources.csv_files import READ_OPTIONS, parse_csv_field
from gridform.sources.files import HadoopPath
from gridform.sources.schemas import (
    INPUT_TABLES,
    NUMERIC_KEY_COLUMNS,
    OPTIONAL_COLUMNS,
    SINGLE_LINE_TABLES,
    MissingColumnsError,
    Schema,
    to_ddl,
    require_columns,
)
from gridform.sources.scratch import outside_scopes

Reader = DataFrameReader | DataStreamReader


def find_table_path(folder: HadoopPath, name: str) -> HadoopPath | None:
    """Find ``<name>.parquet``, falling back to ``<name>.csv``. Either may be a file or a folder."""
    paths = (folder / f"{name}.{extension}" for extension in ("parquet", "csv"))
    return next((path for path in paths if path.exists()), None)


class InputTable:
    """A Parquet or CSV input table with a declared schema.

    Column names are trimmed and matched case-insensitively, and extra columns are ignored.

    CSV rows without ``row_id`` are numbered by file name, then line, so later files take
    precedence. Rows with unparseable numeric keys are dropped; ``unreadable`` returns them.
    """

    def __init__(self, folder: HadoopPath, name: str):
        self.path = find_table_path(folder, name)
        if self.path is None:
            raise FileNotFoundError(
                f"{folder} has neither {name}.parquet nor {name}.csv"
            )
        self._name = name
        self._declared = INPUT_TABLES[name]
        self._format = str(self.path).rpartition(".")[2]
        # The file stream source accepts a folder or a glob pattern, but not a single file.
        self._pattern = folder / f"{{{name}.{self._format}}}"

        # Validate up front: a declared column missing from the files would silently read as null.
        columns = self._configured(folder.spark.read).load(str(self.path)).columns
        self._own_names = {column.strip().lower(): column for column in columns}
        optional = OPTIONAL_COLUMNS | ({"row_id"} if self._format == "csv" else set())
        require_columns(
            self._own_names, [c for c in self._declared if c not in optional], name
        )

    def read(self, if_present: Iterable[str] = ()) -> DataFrame:
        """Read the declared columns, plus any CSV columns listed in ``if_present`` as strings."""
        if self._format == "parquet":
            return self._scan(self.path.spark.read, self.path)
        extra_schema = {
            name: "string" for name in if_present if name in self._own_names
        }
        return self._typed(self._numbered_lines, {**self._declared, **extra_schema})

    def unreadable(self) -> DataFrame | None:
        """Return the raw CSV rows that ``read`` and ``stream`` reject, or None for Parquet."""
        if self._format == "parquet":
            return None
        rejected_df = self._numbered_lines.filter(~self._has_keys())
        return rejected_df.select(
            *(name for name in self._declared if name in rejected_df.columns)
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest file first."""
        if "row_id" in self._declared and "row_id" not in self._own_names:
            raise MissingColumnsError(
                f"{self._name} needs a row_id column to be streamed: files may arrive in any order,"
                " so only it can tell a correction from the row that it corrects"
            )
        reader = self.path.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        df = self._scan(reader, self.path if self.path.is_folder() else self._pattern)
        return df if self._format == "parquet" else self._typed(df, self._declared)

    @cached_property
    def _numbered_lines(self) -> DataFrame:
        raw_df = self._scan(self.path.spark.read, self.path)
        if "row_id" in self._own_names or "row_id" not in self._declared:
            return raw_df
        sort_keys = {
            "_file": input_file_name(),
            "_block": input_file_block_start(),
            "_line": monotonically_increasing_id(),
        }
        with outside_scopes():
            indexed_df, _ = add_row_index(
                raw_df.withColumns(sort_keys), list(sort_keys), "row_id"
            )
        return indexed_df.withColumn("row_id", (col("row_id") + 1).cast("string"))

    def _configured(self, reader: Reader) -> Reader:
        if self._format == "parquet":
            return reader.format("parquet")
        is_multiline = self._name not in SINGLE_LINE_TABLES
        return reader.format("csv").options(**READ_OPTIONS, multiLine=is_multiline)

    def _scan(self, reader: Reader, path: HadoopPath) -> DataFrame:
        """Load Parquet with the declared schema, or CSV as strings.

        CSV columns whose names are not valid identifiers are dropped.
        """
        reader = self._configured(reader)
        if self._format == "parquet":
            schema = {
                self._own_names.get(name, name): t for name, t in self._declared.items()
            }
            return reader.schema(to_ddl(schema)).load(str(path)).toDF(*self._declared)
        string_schema = to_ddl(dict.fromkeys(self._own_names.values(), "string"))
        raw_df = reader.schema(string_schema).load(str(path)).toDF(*self._own_names)
        return raw_df.select(*filter(str.isidentifier, self._own_names))

    def _typed(self, raw_df: DataFrame, schema: Schema) -> DataFrame:
        columns = (
            (
                parse_csv_field(col(name), dtype)
                if name in raw_df.columns
                else lit(None).cast(dtype)
            )
            for name, dtype in schema.items()
        )
        return raw_df.filter(self._has_keys()).select(*columns).toDF(*schema)

    def _has_keys(self) -> Column:
        keys = [
            (name, dtype)
            for name, dtype in self._declared.items()
            if name in NUMERIC_KEY_COLUMNS
        ]
        conditions = (
            parse_csv_field(col(name), dtype).isNotNull()
            for name, dtype in keys
            if dtype != "string"
        )
        return reduce(operator.and_, conditions, lit(True))
