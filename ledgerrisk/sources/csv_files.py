"""Read and write UTF-8 CSV with headers, preserving whitespace, quotes, commas and line breaks."""

import csv
import uuid
from collections import defaultdict
from dataclasses import replace
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerrisk.errors import MissingInputError, UnusableDataError
from ledgerrisk.functions.sql import exprs, quoted, union_all
from ledgerrisk.schemas import Columns, RawTableSchema, to_ddl
from ledgerrisk.sources.conform import conform_to_schema
from ledgerrisk.sources.csv_records import csv_records

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
# ord encodes the file split's position in the high bits and the row's index within the task in the low 33 bits.
_SPLIT_PLACES, _ROWS_PER_TASK = 2**29, 2**33


class _CsvFile(NamedTuple):
    path: str
    size: int
    header: tuple[str, ...]
    has_line_breaks: bool


def _is_nested(dtype: str) -> bool:
    return dtype.startswith(("array", "map", "struct"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, overwriting the folder. Nested columns are serialized as JSON.

    Null is written as an empty field, and an empty string as a pair of quotes.
    """
    serialized_df = df.withColumns(
        {name: F.to_json(name) for name, dtype in df.dtypes if _is_nested(dtype)}
    )
    serialized_df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read CSV files written by ``write_csv``, parsing nested columns from JSON."""
    csv_columns = {
        name: "string" if _is_nested(dtype) else dtype
        for name, dtype in columns.items()
    }
    # Use a null marker that never occurs in the data, so only unquoted empty fields are read as null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    df = reader.csv(path, schema=to_ddl(csv_columns))
    nested_columns = {
        name: F.from_json(name, dtype)
        for name, dtype in columns.items()
        if _is_nested(dtype)
    }
    return df.withColumns(nested_columns)


def read_raw_csv(spark: SparkSession, path: str, schema: RawTableSchema) -> DataFrame:
    """Read a raw table from a CSV file or a folder of CSV files. Empty fields are read as null.

    Spark binds CSV columns by position, so files are grouped by header. Every file is split across
    tasks; files with multiline fields use ``csv_records`` to allow this. If the files have no
    ``ord`` column, rows are numbered by file name and then by line.
    """
    csv_files = _inspect_files(
        spark, path, expected=next(name for name in schema.required if name != "ord")
    )
    paths_by_layout = defaultdict(list)
    for file in csv_files:
        paths_by_layout[file.header, file.has_line_breaks].append(file.path)

    conformed_dfs = []
    for (header, has_line_breaks), file_paths in paths_by_layout.items():
        path_filter = file_paths if len(paths_by_layout) > 1 else None
        if has_line_breaks:
            position_exprs = "file AS _file", "0L AS _offset", "record_no AS _line"
            df = _parse_records(
                csv_records(spark, path, path_filter), header, *position_exprs
            )
        else:
            df = spark.read.options(**_CSV_OPTIONS).csv(
                path, schema=_build_string_schema(header)
            )
            df = (
                df.filter(F.col("_metadata.file_path").isin(path_filter))
                if path_filter
                else df
            ).selectExpr(
                "*",
                "_metadata.file_path AS _file",
                "_metadata.file_block_start AS _offset",
                f"monotonically_increasing_id() % {_ROWS_PER_TASK} AS _line",
            )
        if "ord" in schema.required and "ord" not in map(str.lower, header):
            df = _add_row_numbers(df, csv_files)
        conformed_dfs.append(
            conform_to_schema(
                df.drop("_file", "_offset", "_line"), schema, origin=file_paths[0]
            )
        )
    return union_all(conformed_dfs)


def read_numbered_csv(
    spark: SparkSession, path: str, schema: RawTableSchema
) -> DataFrame:
    """Read a raw table from a single file of any size, adding each record's 1-based position as ``record_no``."""
    records_df = csv_records(spark, path)
    header_rows = records_df.filter("record_no = 0").limit(2).collect()
    if len(header_rows) != 1:
        raise MissingInputError(f"{path} must be exactly one CSV file with a header")
    header = _parse_header(header_rows[0].record)
    if "record_no" in map(str.lower, header):
        raise UnusableDataError(f"{path} has a column record_no of its own")
    schema_without_ord = replace(
        schema,
        required={
            name: dtype for name, dtype in schema.required.items() if name != "ord"
        },
    )
    return conform_to_schema(
        _parse_records(records_df, header, "record_no"), schema_without_ord, origin=path
    )


def _build_string_schema(header: tuple[str, ...]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in header)


def _parse_records(
    records_df: DataFrame, header: tuple[str, ...], *passthrough_exprs: str
) -> DataFrame:
    """Parse CSV records into columns. The ``inline`` generator avoids reparsing on each downstream field reference."""
    fields = F.from_csv(
        "record",
        _build_string_schema(header),
        {name: str(value) for name, value in _CSV_OPTIONS.items()},
    )
    return records_df.filter("record_no > 0").select(
        *exprs(*passthrough_exprs), F.inline(F.array(fields))
    )


def _add_row_numbers(df: DataFrame, csv_files: list[_CsvFile]) -> DataFrame:
    """Add ``ord``. A split's position is its offset in the concatenated files, in units much smaller than a split."""
    unit_bytes = sum(file.size for file in csv_files) // _SPLIT_PLACES + 1
    start_offsets = list(
        accumulate((file.size // unit_bytes + 1 for file in csv_files[:-1]), initial=0)
    )
    file_offsets = pa.table(
        {"_file": [file.path for file in csv_files], "_start": start_offsets}
    )
    return df.join(df.sparkSession.createDataFrame(file_offsets), "_file").selectExpr(
        f"(_start + _offset DIV {unit_bytes}) * {_ROWS_PER_TASK} + _line AS ord",
        *map(quoted, df.columns),
    )


def _inspect_files(spark: SparkSession, path: str, expected: str) -> list[_CsvFile]:
    """Return file metadata in name order, using one text scan. Like a file listing, this collects one row per file.

    Lines that do not contain the ``expected`` column name are set to null so that map-side aggregation collapses them.
    """
    lines_df = (
        spark.read.text(path)
        .filter("value != ''")
        .selectExpr(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_block_start",
            f"if(contains(lower(value), '{expected}'), value, NULL) AS text",
            "monotonically_increasing_id() AS line",
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS is_broken""",
        )
    )
    splits_df = lines_df.groupBy(
        "file_path", "file_size", "file_block_start", "text"
    ).agg(*exprs("min(line) AS line", "bool_or(is_broken) AS is_broken"))
    metadata_df = splits_df.groupBy("file_path", "file_size").agg(
        *exprs("min_by(text, struct(file_block_start, line))", "bool_or(is_broken)")
    )
    csv_files = []
    for file_path, size, first_line, has_line_breaks in sorted(
        metadata_df.collect(), key=lambda row: unquote(row[0])
    ):
        if first_line is None:
            raise MissingInputError(f"{file_path} lacks the required column {expected}")
        csv_files.append(
            _CsvFile(file_path, size, _parse_header(first_line), has_line_breaks)
        )
    if not csv_files:
        raise MissingInputError(f"{path} holds no CSV file with a header")
    return csv_files


def _parse_header(header: str) -> tuple[str, ...]:
    names = next(csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")]))
    return tuple(name or f"_c{index}" for index, name in enumerate(names))
