"""Small synthetic corpora rich in edge cases. All words, languages and insults here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showsift.sources.records import records_to_df

WHITESPACE_CHARS = " \t\n\v\f\r"
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "x",
    "İß Σ",
    "😀 a b c\x1cd\x00e",
    "a  b",
    "a\tb",
    " a b ",
]

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "tu", "ke"],
    "bb": ["str", "ent", "ich", "ung", "sch", "ke"],
    "fr": ["eau", "oi", "é", "que", "ou", "ke"],
}


def words_of(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE_CHARS}]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, "bb")
    return " ".join(words)


def generate_edge_case_corpus(seed: int = 0) -> list[tuple[int, str | None]]:
    """Generate (doc_id, text) rows with shared lines and passages, exact and near duplicates, repeated words and a very long text."""
    rng = random.Random(seed)
    shared_lines = [generate_text(rng, n) for n in (2, 5, 5, 12, 13, 14, 60)]
    texts = []
    for _ in range(60):
        lines = [
            (
                rng.choice(shared_lines)
                if rng.random() < 0.3
                else generate_text(rng, rng.randint(1, 40))
            )
            for _ in range(5)
        ]
        texts.append(
            "\n".join(
                rng.choice([line, line, line.upper(), f" {line}\r"]) for line in lines
            )
        )
    texts += [texts[0]] * 30 + [
        apply_random_edits(rng, rng.choice(texts[:4]), rng.randint(1, 3))
        for _ in range(40)
    ]
    texts += [
        "ho " * 12,
        "ho " * 13,
        "ho " * 200,
        "ho ha " * 50,
        generate_text(rng, 30_000) + "\n" + shared_lines[-1],
    ]
    texts += EDGE_CASE_TEXTS * 2
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(10_000), len(texts) - 2)]
    return rng.sample(list(zip(doc_ids, texts)), len(texts))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, with extra columns to test for collisions with an operator's own column names."""
    return records_to_df(spark, rows, "doc_id bigint, text string").withColumns(
        {name: F.lit("mine") for name in extra_columns}
    )


def write_table(
    spark: SparkSession, data_dir: Path, name: str, rows: Iterable[tuple], schema: str
) -> str:
    records_to_df(spark, rows, schema).coalesce(2).write.parquet(
        str(data_dir / f"{name}.parquet")
    )
    return str(data_dir)
