"""Tests that packing assigns every token to exactly one sequence without exceeding any sequence limit."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from showsift.llm import queries
from showsift.llm.packing import (
    SequenceLimits,
    build_sequences,
    split_examples,
    assign_sequences,
    pack,
)
from showsift.llm.tokenizing import tokenize
from tests.llm.corpus import generate_edge_case_corpus, documents, ids_of, write_table
from tests.support import assert_same_rows, settings


def assert_contiguous_packing(chunks: list, max_tokens: int) -> None:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        *offsets, end = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and end <= max_tokens


def test_packs_complementary_examples_into_same_sequence():
    sequence_ids, _ = assign_sequences(
        np.array([5, 5, 5, 5]), np.array([0, 0, 5, 5]), SequenceLimits(10, 4, 5)
    )
    assert sorted(sequence_ids[:2]) == sorted(sequence_ids[2:]) == [0, 1]


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(1000, 50, 1000),
        SequenceLimits(1000, 3, 1000),
        SequenceLimits(1000, 50, 400),
    ],
)
def test_respects_binding_limit_with_high_utilization(limits):
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 400, 1500)
    loss_tokens = rng.integers(lengths + 1)
    sequence_ids, _ = assign_sequences(lengths, loss_tokens, limits)
    usage = np.array(
        [np.bincount(sequence_ids, weights) for weights in (lengths, None, loss_tokens)]
    ).T
    utilization = usage / [limits.tokens, limits.segments, limits.loss_tokens]
    assert utilization.max() <= 1 and utilization.mean(axis=0).max() > 0.97


def test_rejects_chunk_exceeding_limits():
    with pytest.raises(ValueError, match="exceeds"):
        assign_sequences(np.array([5]), np.array([5]), SequenceLimits(10, 4, 4))


def test_splits_and_packs_all_documents(spark, corpus_dir, encode):
    chunks = queries.packed_documents(spark, corpus_dir).collect()
    expected = [
        (
            doc_id,
            start,
            len(chunk_tokens := token_ids[start : start + 4096]),
            zlib.crc32(chunk_tokens),
            len(token_ids),
        )
        for doc_id, token_ids in (
            (doc_id, np.array(encode(text), "<u4"))
            for doc_id, text in generate_edge_case_corpus()
        )
        for start in range(0, len(token_ids), 4096)
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    assert_contiguous_packing(chunks, 4096)
    assert (
        len({chunk.sequence_id for chunk in chunks})
        <= sum(chunk.length for chunk in chunks) // 4096 + 2
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, vocabulary, encode):
    rows = [
        (None, "no id"),
        (1, None),
        *[(2, "again")] * 30,
        *[(n, "word " * n) for n in range(3, 40)],
    ]
    limits = SequenceLimits(16, 3, 10)
    examples_df = tokenize(
        documents(spark, rows, ["offset", "start", "a.b"]), vocabulary
    )
    chunks_df = split_examples(examples_df, limits, prompt_tokens=F.col("doc_id") - 12)
    packed_df = pack(chunks_df, limits, shard_pieces=40)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        repacked_rows = pack(
            chunks_df.repartition(3), limits, shard_pieces=40
        ).collect()
    assert_same_rows(repacked_rows, packed_df)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed_df, limits, pad_id=7).collect()
    }
    actual, n_loss_tokens = [], 0
    for chunk in packed_df.collect():
        token_ids = ids_of(sequences[chunk.sequence_id].ids)[chunk.offset :][
            : chunk.length
        ]
        actual += [
            (chunk.doc_id, position, token, chunk["a.b"])
            for position, token in enumerate(token_ids, chunk.start)
        ]
        n_loss_tokens += chunk.loss_tokens
    assert_same_rows(
        actual,
        [
            (n, *indexed_token, "mine")
            for n, text in rows
            for indexed_token in enumerate(encode(text))
        ],
    )
    assert n_loss_tokens == sum(min(len(encode(text)), 13) for _, text in rows)
    for _, token_ids, segments in sequences.values():
        unpadded_length = sum(segment.length for segment in segments)
        assert ids_of(token_ids)[unpadded_length:] == [7] * (16 - unpadded_length)
        assert (
            len(segments) <= 3
            and sum(segment.loss_tokens for segment in segments) <= 10
        )


def test_only_assistant_responses_count_as_loss_tokens(spark, tmp_path, encode):
    # Synthetic chat turns.
    turns = [
        (1, 0, "user", "a long question"),
        (1, 1, "assistant", "yes"),
        (1, 2, "user", "bye"),
    ]
    turns += [
        (2, 0, "assistant", None),
        (2, 0, "assistant", None),
        (3, None, None, "lost"),
    ]
    schema = "conv_id bigint, turn bigint, role string, text string"
    data_dir = write_table(spark, tmp_path, "conversations", turns, schema)
    packed_df = queries.packed_instructions(spark, data_dir).select(
        "conv_id", "length", "loss_tokens", "sequence_id"
    )
    assert_same_rows(
        packed_df, [(1, len(encode("a long question")) + 2, 2, 0), (2, 1, 1, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack(queries.split_documents(documents(spark, [])), SequenceLimits()).collect()
        == []
    )
