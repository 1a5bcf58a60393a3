"""Tests that token IDs match the reference tokenizer and round-trip losslessly through Huffman coding and storage."""

import random
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from showsift.errors import IncompleteTableError
from showsift.llm import queries
from showsift.llm.huffman import HuffmanCode, code_lengths
from showsift.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from showsift.llm.tokenizing import Encoder, Vocabulary, vocabulary_path
from tests.llm.corpus import generate_edge_case_corpus, documents, ids_of
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("name", "by_words"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_fast_paths_match_full_text_tokenization(name, by_words):
    # Generate random text from characters that normalizers and pre-tokenizers treat specially.
    fragments = [
        *map(chr, range(256)),
        *"  \n.,aAsté" * 20,
        "'s",
        "'RE",
        "́",
        "İ",
        "Σ",
        " ",
        "😀",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    vocabulary = Vocabulary.load(vocabulary_path(name), end_id=2)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    encoder = Encoder(vocabulary)
    assert encoder.by_words == by_words
    expected = Tokenizer.from_str(vocabulary.definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert list(map(ids_of, encoder.encode(pa.array(texts)).to_pylist())) == [
        [*encoding.ids, 2] for encoding in expected
    ]


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_code_lengths_are_optimal_within_max_bits(max_bits):
    counts = np.array([1, 1, 0, 3, 9, 27, 200])
    candidates = (
        np.array(combination)
        for combination in product(range(1, max_bits + 1), repeat=6)
    )
    min_total_bits = min(
        counts[counts > 0] @ candidate
        for candidate in candidates
        if (0.5**candidate).sum() <= 1
    )
    lengths = code_lengths(counts, max_bits)
    assert (
        counts @ lengths == min_total_bits
        and lengths.max() <= max_bits
        and lengths[2] == 0
    )
    with pytest.raises(ValueError, match="leave room"):
        code_lengths(counts, 2)


@pytest.mark.parametrize("n_ids", [1, 2, 63, 64, 65, 20_000])
def test_blocks_decode_independently(n_ids):
    token_ids = np.random.default_rng(n_ids).zipf(1.3, n_ids) % 3000
    code = HuffmanCode(code_lengths(np.bincount(token_ids), 12))
    bits, checkpoints = code.encode(token_ids, block_ids=64)
    assert (code.decode(bits, checkpoints, 64)[:n_ids] == token_ids).all()
    last_block = token_ids[(len(checkpoints) - 1) * 64 :]
    assert (
        code.decode(bits, checkpoints[-1:], 64)[: len(last_block)] == last_block
    ).all()


def test_codes_are_canonical():
    bits, _ = HuffmanCode(np.array([3, 1, 3, 2])).encode(
        np.array([1, 3, 0, 2]), block_ids=8
    )
    assert f"{int.from_bytes(bits[:2]):016b}".startswith("0" + "10" + "110" + "111")


def test_documents_round_trip_at_expected_offsets(spark, corpus_dir, encode):
    tokenized_docs = [
        (doc_id, encode(text)) for doc_id, text in sorted(generate_edge_case_corpus())
    ]
    offsets = accumulate((len(ids) for _, ids in tokenized_docs), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(tokenized_docs, offsets)
    ]
    assert_same_rows(queries.stored_tokens(spark, corpus_dir), expected)


def test_round_trips_edge_case_rows_and_reads_range_across_frames(
    spark, tmp_path, vocabulary, encode
):
    rows = [
        (None, "no id"),
        (1, None),
        (2, "twice"),
        (2, "twice"),
        *[(n, f"text {n} " * n) for n in range(3, 40)],
    ]
    docs_df = documents(spark, rows[::-1], ["ids", "part"])
    output_dir = str(tmp_path)
    write_token_files(docs_df, vocabulary, output_dir, block_ids=16, frame_ids=100)
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [(row.doc_id, ids_of(row.ids)) for row in stored_rows] == [
        (doc_id, encode(text)) for doc_id, text in rows
    ]
    range_rows = sorted(read_token_range(spark, output_dir, 37, 1001).collect())
    assert len(range_rows) > 3 and range_rows[0].start == 37
    assert (
        b"".join(row.ids for row in range_rows)
        == b"".join(row.ids for row in stored_rows)[4 * 37 : 4 * 1001]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, vocabulary, output_dir)


def test_reads_empty_table_and_rejects_missing_success_marker(
    spark, tmp_path, vocabulary
):
    write_token_files(documents(spark, []), vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    (tmp_path / "parts" / "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        read_token_files(spark, str(tmp_path))
