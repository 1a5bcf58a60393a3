"""Line-level deduplication to remove boilerplate shared by many documents.

Two Bloom filters track the lines seen at least once and at least twice. Most lines are absent from the second
filter and are guaranteed unique. Only the remaining candidates are grouped, by the SHA-256 of the normalized
line, to confirm duplicates and choose the document that keeps each one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched
from string import ascii_lowercase, ascii_uppercase, whitespace
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.llm.arrays import run_offsets
from showsift.llm.frames import (
    prevent_inlining,
    select_texts_with_id,
    temp_column_name,
    row_key,
    text_or_empty,
    join_by_row_key,
    with_group_aggregates,
)
from showsift.llm.parcels import MESSAGE_SCHEMA, pack_messages, unpack_messages
from showsift.operators.skew import lookup_join
from showsift.operators.small_sides import fits_broadcast
from showsift.sources.scratch import materialize, staged

# Each key sets one bit in each 16-bit lane of a single 64-bit word. The false positive rate is under 1%.
LINES_PER_WORD = 4
LANES = range(0, 64, 16)
WORDS_PER_SEGMENT = 2**16
BATCHES_PER_FLUSH = 100

# Sparse representation of both filters. Words with no bits set are not stored.
_FILTER_DTYPE = np.dtype([("word", "i8"), ("once", "i8"), ("twice", "i8")])


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from all but the first or last by ``doc_id``.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing A-Z.
    Lines shorter than ``min_chars`` code points after trimming are always kept.

    Every row is returned with all its columns, the updated ``text``, ``n_lines`` (before removal) and
    ``n_dropped``, overwriting existing columns with those names. A null text becomes one empty line. Rows that
    share an id count as one document, but each is edited based on its own lines. Rows with a null id are neither
    counted nor deduplicated. Empty input produces empty output.
    """
    if min_documents < 2 or keep not in ("first", "last"):
        raise ValueError(
            f"need min_documents >= 2 and keep 'first' or 'last', got {min_documents} and {keep!r}"
        )
    aggregates = {
        "n_documents": F.count_distinct("doc_id"),
        "keeper": (F.min if keep == "first" else F.max)("doc_id"),
    }
    with staged(line_digests(docs, min_chars)) as lines:
        is_duplicate = F.col("n_documents") >= min_documents
        duplicates = with_group_aggregates(
            find_candidate_duplicates(lines),
            "digest",
            aggregates,
            "doc_id",
            having=is_duplicate,
        )
        duplicates_by_row = duplicates.filter("doc_id != keeper").groupBy(
            F.struct("doc_id", "text_hash").alias("row_key")
        )
        lines_to_drop = materialize(
            duplicates_by_row.agg(F.collect_set("position").alias("positions"))
        )
    return _remove_lines(docs, lines_to_drop)


def line_digests(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``position`` and ``digest`` per normalized line of at least ``min_chars``."""
    texts = select_texts_with_id(docs).select(row_key().alias("row_key"), "text")
    lines = texts.select(
        "row_key.*", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(whitespace))).filter(
        F.length("line") >= min_chars
    )
    normalized_line = F.translate("line", ascii_uppercase, ascii_lowercase)
    return trimmed.withColumn("digest", F.unhex(F.sha2(normalized_line, 256))).drop(
        "line"
    )


def find_candidate_duplicates(lines: DataFrame) -> DataFrame:
    """Return all rows of ``lines`` whose ``digest`` occurs more than once, plus a few false positives.

    The Bloom filters are sized from the line count, so they never saturate. The seen-twice filter is broadcast
    when small enough, which avoids shuffling the lines; otherwise they are shuffled by filter word.
    """
    n_words = lines.count() // LINES_PER_WORD + 1
    probes = lines.withColumns(
        {"word": F.pmod(F.xxhash64("digest"), F.lit(n_words)), "mask": _bloom_mask()}
    )
    duplicate_filter = materialize(
        _build_duplicate_filter(probes.select("word", "mask"))
    )
    if fits_broadcast(duplicate_filter):
        joined = probes.join(F.broadcast(duplicate_filter), "word")
    else:
        joined = lookup_join(probes, duplicate_filter, ["word"], "doc_id")
    return joined.filter("(twice & mask) = mask").select(*lines.columns)


def _bloom_mask() -> Column:
    hash_bits = F.xxhash64("digest", F.lit("bits"))
    bit_positions = [
        F.shiftright(hash_bits, lane).bitwiseAND(15).cast("int") + lane
        for lane in LANES
    ]
    return reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ],
    )


def _build_duplicate_filter(probes: DataFrame) -> DataFrame:
    """Build partial Bloom filters in each partition, merge them by segment, and keep only words that can match."""

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, BATCHES_PER_FLUSH):
            table = pa.Table.from_batches(batch_group)
            filters = np.zeros(table.num_rows, _FILTER_DTYPE)
            filters["word"], filters["once"] = (
                table["word"].to_numpy(),
                table["mask"].to_numpy(),
            )
            filters = _merge_filters(filters)
            yield from pack_messages(
                filters, filters["word"] // WORDS_PER_SEGMENT
            ).to_batches()

    def merge_segment(messages: pa.Table) -> pa.Table:
        filters = _merge_filters(unpack_messages(messages, _FILTER_DTYPE)[0])
        can_match = np.all(
            [(filters["twice"] >> lane) & 0xFFFF for lane in LANES], axis=0
        )
        return pa.table({name: filters[name][can_match] for name in ("word", "twice")})

    return (
        probes.mapInArrow(build_partial_filters, MESSAGE_SCHEMA)
        .groupBy("address")
        .applyInArrow(merge_segment, "word bigint, twice bigint")
    )


def _merge_filters(filters: np.ndarray) -> np.ndarray:
    """Merge each word's entries pairwise. A ``twice`` bit is set if either entry has it or both have it in ``once``."""
    filters = filters.take(np.argsort(filters["word"], kind="stable"))
    while len(offsets := run_offsets(filters["word"])) <= len(filters):
        is_right = (
            np.arange(len(filters)) - np.repeat(offsets[:-1], np.diff(offsets))
        ) % 2 == 1
        right = np.flatnonzero(is_right)
        once = filters["once"]
        twice = filters["twice"]
        twice[right - 1] |= twice[right] | (once[right - 1] & once[right])
        once[right - 1] |= once[right]
        filters = filters.compress(~is_right)
    return filters


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    match_col = temp_column_name()
    lines_col = temp_column_name()
    joined = join_by_row_key(docs, lines_to_drop, match_col).withColumn(
        lines_col, prevent_inlining(F.split(text_or_empty(), "\n"))
    )
    drop_positions = F.col(match_col)["positions"]
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), drop_positions
    )
    cleaned_text = F.array_join(
        F.transform(keep_positions, lambda position: F.get(lines_col, position)), "\n"
    )
    output_columns = {
        "text": F.when(drop_positions.isNull(), text_or_empty()).otherwise(
            cleaned_text
        ),
        "n_lines": F.size(lines_col).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(drop_positions), F.lit(0)).cast("bigint"),
    }
    return joined.withColumns(output_columns).drop(match_col, lines_col)
