"""Read input tables from Parquet, CSV or a file stream, always with their declared schema."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from kithgraph.sources.schemas import SCHEMAS
from kithgraph.sources.storage import StoragePath

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CRLF = "\r\n"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet`` in ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several Parquet tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_csv_tables(
    spark: SparkSession, csv_dir: str, names: Iterable[str], multiline: bool = True
) -> dict[str, DataFrame]:
    """Read the CSV files or folders ``<name>.csv`` in ``csv_dir``. Fail fast if any are missing, listing them all.

    Empty strings and unparseable fields become null, and the row is kept. Each file must have a header that matches
    the schema. Spark can't split a file whose fields may contain line breaks, so supply a large table as a
    folder of files, or pass ``multiline=False`` if it has no such fields.
    """
    paths = {name: f"{csv_dir}/{name}.csv" for name in names}
    missing = [path for path in paths.values() if not StoragePath(spark, path).exists()]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")
    return {
        name: _read_csv(spark, path, SCHEMAS[name], multiline)
        for name, path in paths.items()
    }


def read_feed_stream(
    spark: SparkSession, feed_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``feed_dir``, oldest first, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def _read_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool
) -> DataFrame:
    # Read doubles as strings: the CSV reader accepts one spelling of NaN and infinity, a cast accepts all common ones.
    read_schema = schema.replace(" double", " string")
    options = {
        **CSV_DIALECT,
        "multiLine": multiline,
        "mode": "PERMISSIVE",
        "enforceSchema": False,
    }
    cast_exprs = [
        f"try_cast({name} AS {dtype}) AS {name}"
        for name, dtype in map(str.split, schema.split(","))
    ]

    def read_files(files: str | list[str], line_ending: str | None = None) -> DataFrame:
        return (
            spark.read.schema(read_schema)
            .options(**options)
            .csv(files, lineSep=line_ending)
        )

    df = read_files(path)
    # Set CRLF explicitly, because auto-detection would also convert CRLF to LF inside quoted fields.
    if multiline and CRLF in (files_by_ending := _group_files_by_line_ending(df)):
        df = reduce(
            DataFrame.union,
            (
                read_files(files, line_ending)
                for line_ending, files in files_by_ending.items()
            ),
        )
    return df.selectExpr(*cast_exprs)


def _group_files_by_line_ending(df: DataFrame) -> dict[str | None, list[str]]:
    """Group the input files by their header's line ending: CRLF, or None for all others."""
    files_by_ending = defaultdict(list)
    for file in map(unquote, df.inputFiles()):
        header = (
            StoragePath(df.sparkSession, file)
            .read_bytes(at_most=1024)
            .partition(b"\n")[0]
        )
        files_by_ending[
            CRLF if header.isascii() and header.endswith(b"\r") else None
        ].append(file)
    return files_by_ending
