"""Split CSV files with quoted line breaks into records in parallel.

Spark reads such a file in one task, because a task that starts mid-file cannot tell whether it is inside
quotes. This module speculatively parses each block of lines for both initial quote states. A prefix scan
over the results, one row per block, then determines each block's actual initial state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showsift.errors import SourceError
from showsift.operators.small_sides import broadcast_if_small
from showsift.sources.scratch import materialize

# Match a line that ends inside a quoted field. Only a leading quote opens a field, so stray quotes are ignored.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'
)

# Match a continuation line whose closing quote falls mid-field, which means the opening quote was never closed.
_INVALID_CLOSING_QUOTE_PATTERN = r'\A(?:[^"]++|"")*+"(?!,|\r?\z)'


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Return each record's ``file``, zero-based ``number`` in that file, and ``text`` without the line terminator.

    A file with an unclosed quote raises ``SourceError`` before any lines are concatenated.
    """
    lines_df = spark.read.text(location, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        F.col("value").rlike(_ENDS_IN_QUOTES_PATTERN).alias("opens"),
        F.concat(F.lit('"'), "value")
        .rlike(_ENDS_IN_QUOTES_PATTERN)
        .alias("stays_open"),
        F.col("value").rlike(_INVALID_CLOSING_QUOTE_PATTERN).alias("closes_badly"),
    )
    block_window = "OVER (PARTITION BY file, block ORDER BY line)"
    preceding_window = _preceding_rows_window("file, block", "line")
    lines_df = materialize(
        _accumulate_quote_state(lines_df, "file, block", "line").selectExpr(
            "*",
            f"count_if(NOT opens) {preceding_window} AS ends_from_outside",
            f"count_if(NOT stays_open) {preceding_window} AS ends_from_inside",
            f"closes_badly AND lag(opens, 1, false) {block_window} AS breaks_from_outside",
            f"closes_badly AND lag(stays_open, 1, true) {block_window} AS breaks_from_inside",
        )
    )
    blocks_df = materialize(_compute_block_start_states(lines_df))
    if malformed_file := blocks_df.filter("broken").agg(F.min("file")).first()[0]:
        raise SourceError(f"{malformed_file} has a quoted field that is never closed")
    record_number = F.expr(
        "first_number + if(inside, ends_from_inside, ends_from_outside) AS number"
    )
    record_text = F.array_join(
        F.expr("sort_array(collect_list(struct(block, line, value))).value"), "\n"
    )
    lines_by_record = lines_df.join(
        broadcast_if_small(blocks_df), ["file", "block"]
    ).groupBy("file", record_number)
    return lines_by_record.agg(F.regexp_replace(record_text, r"\r\z", "").alias("text"))


def _compute_block_start_states(lines_df: DataFrame) -> DataFrame:
    """Return each block's initial quote state (``inside``), first record number and malformed flag (``broken``)."""
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.expr("max_by(opens, line) AS opens"),
        F.expr("max_by(stays_open, line) AS stays_open"),
        F.expr("count_if(NOT opens) AS ends_from_outside"),
        F.expr("count_if(NOT stays_open) AS ends_from_inside"),
        F.expr("bool_or(breaks_from_outside) AS breaks_from_outside"),
        F.expr("bool_or(breaks_from_inside) AS breaks_from_inside"),
    )
    file_window = "OVER (PARTITION BY file ORDER BY block)"
    is_malformed = f"if(inside, breaks_from_inside, breaks_from_outside) OR opens AND lead(block) {file_window} IS NULL"
    offset = f"sum(if(inside, ends_from_inside, ends_from_outside)) {_preceding_rows_window('file', 'block')}"
    return (
        _accumulate_quote_state(blocks_df, "file", "block")
        .selectExpr("*", f"lag(opens, 1, false) {file_window} AS inside")
        .selectExpr(
            "file",
            "block",
            "inside",
            f"coalesce({offset}, 0) AS first_number",
            f"{is_malformed} AS broken",
        )
    )


def _accumulate_quote_state(
    segments_df: DataFrame, partition_by: str, order_by: str
) -> DataFrame:
    """Convert the per-segment ``opens`` and ``stays_open`` flags to cumulative ones within each window partition.

    The flags indicate whether the text ends inside quotes when it starts outside (``opens``) or inside
    (``stays_open``). Each segment therefore preserves the quote state, toggles it, or sets it to a constant.
    """
    running_window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return (
        segments_df.selectExpr(
            "*",
            f"count_if(opens AND NOT stays_open) {running_window} % 2 = 1 AS flipped",
        )
        .selectExpr(
            "*",
            f"last(if(opens = stays_open, opens != flipped, NULL), true) {running_window} AS settled",
        )
        .withColumn("opens", F.expr("coalesce(settled, false) != flipped"))
        .withColumn("stays_open", F.expr("coalesce(settled, true) != flipped"))
        .drop("flipped", "settled")
    )


def _preceding_rows_window(partition_by: str, order_by: str) -> str:
    return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
