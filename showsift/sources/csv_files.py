"""Read and write UTF-8 CSV files with a header. Quotes are escaped by doubling, and backslashes are literal."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from showsift.errors import SourceError
from showsift.sources.csv_records import read_records

_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType,
    *,
    exact_header: bool = False,
) -> DataFrame:
    """Read the columns in ``schema``. Empty and unparseable fields become null.

    Columns are matched by name and extra ones are ignored, unless ``exact_header`` requires exactly the
    schema's columns in order. In both modes, the read fails if headers differ between files.
    """
    header = read_header(spark, location)
    if header != schema.names and (
        exact_header or not set(schema.names) <= set(header)
    ):
        raise SourceError(
            f"{location} has the columns {header}, expected {schema.names}"
        )
    all_non_string = all(
        name in schema.names and schema[name].dataType != StringType()
        for name in header
    )
    raw_df = _read_fields(spark, location, header, multiline=not all_non_string)
    return raw_df.select(
        *[F.col(field.name).try_cast(field.dataType) for field in schema]
    )


def read_csv_as_text(
    spark: SparkSession, location: str, *, multiline: bool
) -> DataFrame:
    """Read every column in the header as a string."""
    return _read_fields(
        spark, location, read_header(spark, location), multiline=multiline
    )


def read_header(spark: SparkSession, location: str) -> list[str]:
    """Return the column names from the first line of one of the files."""
    row = (
        spark.read.text(location, lineSep="\n")
        .filter("_metadata.file_block_start = 0")
        .first()
    )
    return next(csv.reader([row.value if row else ""]))


def write_csv(df: DataFrame, location: str) -> None:
    """Write a directory of CSV files, overwriting existing output. Nulls are written as empty fields."""
    df.write.csv(location, mode="overwrite", header=True, emptyValue="", **_DIALECT)


def _read_fields(
    spark: SparkSession, location: str, header: list[str], *, multiline: bool
) -> DataFrame:
    """Read all columns as strings. Each line is one record unless ``multiline`` is set.

    Spark's ``multiLine`` mode is avoided: it uses one task per file, converts CRLF inside a field to LF
    if records end in CRLF, and merges the records after an unclosed quote into that field.
    """
    schema = StructType([StructField(name, StringType()) for name in header])
    if not multiline:
        return spark.read.csv(
            location, schema, enforceSchema=False, header=True, **_DIALECT
        )
    fields = F.from_csv("text", schema.toDDL(), _DIALECT)
    error_message = F.concat(
        F.lit("CSV header does not conform to that of the other files: "), "file"
    )
    expected_header = F.struct(
        *[F.lit(name or None).cast("string").alias(name) for name in header]
    )
    header_check = F.when(fields != expected_header, F.raise_error(error_message))
    is_data_row = F.when(F.col("number") > 0, F.col("text") != "").otherwise(
        header_check
    )
    return (
        read_records(spark, location)
        .filter(is_data_row)
        .select(F.inline(F.array(fields)))
    )
