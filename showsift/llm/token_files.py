"""Read and write a corpus as Huffman-encoded token ids.

A token folder holds three Parquet tables, so Spark commits and splits them like any other table:

``code``
    The code length of every token id in the corpus, used to rebuild the canonical Huffman code.
``frames``
    The corpus sorted by ``doc_id``, one file per ``part``. Each row is a frame of complete documents: its
    ``offset`` in the partition, ``n_ids``, ``doc_ids``, ``doc_lengths``, the encoded ``bits``, and a bit
    offset in ``checkpoints`` for every ``block_ids`` tokens, so each block can be decoded independently.
``parts``
    The global token offset of each partition. It is written last and marks the folder as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showsift.errors import IncompleteTableError
from showsift.llm.arrays import (
    slice_by_bytes,
    from_binary,
    sizes_to_offsets,
    to_binary,
    to_lists,
)
from showsift.llm.huffman import HuffmanCode, code_lengths
from showsift.llm.tokenizing import Vocabulary, tokenize
from showsift.sources import filesystem
from showsift.sources.records import records_to_df
from showsift.sources.scratch import staged

_CODE_SCHEMA = "id bigint, length int"
_PART_SCHEMA = "part int, part_start bigint"
_FRAME_SCHEMA = """part int, offset bigint, n_ids bigint, block_ids bigint,
    doc_ids array<bigint>, doc_lengths array<bigint>, checkpoints array<bigint>, bits binary"""


def write_token_files(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    *,
    max_code_bits: int = 18,
    block_ids: int = 512,
    frame_ids: int = 2**20,
) -> None:
    """Tokenize each document once and write it to a new ``folder`` using a corpus-wide Huffman code.

    A frame holds about ``frame_ids`` tokens, or more if a single document is longer. Null and empty texts are
    stored as just the end-of-text id. No rows are dropped: null ``doc_id`` values sort first, and duplicates
    are ordered by their token bytes. Other columns are ignored, and empty input reads back as an empty table.
    Existing output is never overwritten: the write fails if the folder already contains token files.
    """
    spark = docs_df.sparkSession
    vocab_size = vocabulary.n_ids()
    dtype = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
    texts_df = docs_df.select(F.col("doc_id").cast("bigint"), "text")
    with staged(tokenize(texts_df, vocabulary, dtype.itemsize)) as tokens_df:
        lengths = code_lengths(_count_ids(tokens_df, dtype, vocab_size), max_code_bits)
        used_ids = np.flatnonzero(lengths)
        _write_small_table(
            records_to_df(
                spark, zip(used_ids.tolist(), lengths[used_ids].tolist()), _CODE_SCHEMA
            ),
            folder,
            "code",
        )
        sorted_df = tokens_df.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "ids"
        )
        frames_df = _encode_frames(
            sorted_df, HuffmanCode(lengths), dtype, block_ids, frame_ids
        )
        frames_df.write.parquet(
            filesystem.join(folder, "frames"), compression="uncompressed"
        )
    # Only one row per partition is collected to the driver.
    part_sizes = dict(
        sorted(
            _read_table(spark, folder, "frames", _FRAME_SCHEMA)
            .groupBy("part")
            .agg(F.sum("n_ids"))
            .collect()
        )
    )
    _write_small_table(
        records_to_df(
            spark,
            zip(part_sizes, accumulate(part_sizes.values(), initial=0)),
            _PART_SCHEMA,
        ),
        folder,
        "parts",
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and 4-byte ``ids``."""
    code, frames_df = _load_code_and_frames(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_rows(batches):
            lengths = frame["doc_lengths"].values
            offsets = sizes_to_offsets(lengths.to_numpy())
            ids = to_binary(_decode_frame(code, frame, 0, offsets[-1]), offsets)
            columns = [
                frame["doc_ids"].values,
                frame["start"].as_py() + offsets[:-1],
                lengths,
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    return frames_df.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at positions ``[start, stop)``, decoding only the blocks that contain them.

    Returns one row per overlapping frame, with the ``start`` offset of the overlap and its 4-byte ``ids``.
    """
    code, frames_df = _load_code_and_frames(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_rows(batches):
            frame_start = frame["start"].as_py()
            local_start = max(start - frame_start, 0)
            local_stop = min(stop - frame_start, frame["n_ids"].as_py())
            yield pa.record_batch(
                {
                    "start": [frame_start + local_start],
                    "ids": [
                        _decode_frame(code, frame, local_start, local_stop).tobytes()
                    ],
                }
            )

    # Filter on literal partition bounds so predicate pushdown can skip the other partitions' files.
    part_bounds = [
        F.max(F.when(F.col("part_start") <= max(position, 0), F.col("part")))
        for position in (start, stop)
    ]
    pruned_df = frames_df.filter(
        F.col("part").between(
            *_read_table(spark, folder, "parts", _PART_SCHEMA).agg(*part_bounds).first()
        )
    )
    overlaps_range = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_ids"), F.lit(stop)
    )
    return (
        pruned_df.filter(overlaps_range)
        .drop("doc_ids", "doc_lengths")
        .mapInArrow(decode, "start bigint, ids binary")
    )


def _count_ids(tokens_df: DataFrame, dtype: np.dtype, vocab_size: int) -> np.ndarray:
    """Count occurrences of each token id. Tasks pre-aggregate, and the result is bounded by the vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            np.add.at(counts, from_binary(batch["ids"], dtype)[0], 1)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    return _to_dense_array(
        tokens_df.select("ids")
        .mapInArrow(count_partition, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
    )


def _to_dense_array(df: DataFrame) -> np.ndarray:
    ids, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = values
    return dense


def _encode_frames(
    sorted_df: DataFrame,
    code: HuffmanCode,
    dtype: np.dtype,
    block_ids: int,
    frame_ids: int,
) -> DataFrame:
    def to_single_list(values: np.ndarray | pa.Array) -> pa.ListArray:
        return to_lists(values, np.array([0, len(values)]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for chunk in slice_by_bytes(batch, "ids", frame_ids * dtype.itemsize):
                ids, offsets = from_binary(chunk["ids"], dtype)
                bits, checkpoints = code.encode(ids, block_ids)
                yield pa.record_batch(
                    {
                        "part": chunk["part"][:1],
                        "offset": [offset],
                        "n_ids": [len(ids)],
                        "block_ids": [block_ids],
                        "doc_ids": to_single_list(chunk["doc_id"]),
                        "doc_lengths": to_single_list(np.diff(offsets)),
                        "checkpoints": to_single_list(checkpoints),
                        "bits": [bits],
                    }
                )
                offset += len(ids)

    return sorted_df.withColumn("part", F.spark_partition_id()).mapInArrow(
        encode, _FRAME_SCHEMA
    )


def _load_code_and_frames(
    spark: SparkSession, folder: str
) -> tuple[HuffmanCode, DataFrame]:
    """Load the Huffman code and the frames, adding each frame's global token offset as ``start``."""
    if not filesystem.exists(spark, filesystem.join(folder, "parts", "_SUCCESS")):
        raise IncompleteTableError(f"{folder} holds no finished token files")
    frames_df = _read_table(spark, folder, "frames", _FRAME_SCHEMA).join(
        F.broadcast(_read_table(spark, folder, "parts", _PART_SCHEMA)), "part"
    )
    code = HuffmanCode(
        _to_dense_array(_read_table(spark, folder, "code", _CODE_SCHEMA))
    )
    return code, frames_df.withColumn("start", F.col("part_start") + F.col("offset"))


def _write_small_table(df: DataFrame, folder: str, name: str) -> None:
    writer = df.coalesce(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.parquet(filesystem.join(folder, name))


def _read_table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(filesystem.join(folder, name))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _decode_frame(
    code: HuffmanCode, frame: pa.StructScalar, start: int, stop: int
) -> np.ndarray:
    block_ids = frame["block_ids"].as_py()
    checkpoints = frame["checkpoints"].values.to_numpy()[
        start // block_ids : (stop - 1) // block_ids + 1
    ]
    ids = code.decode(frame["bits"].as_py(), checkpoints, block_ids)
    return ids[start % block_ids :][: stop - start].astype("<u4", copy=False)
