"""Queries that run the operators with production settings, as functions of ``(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text) as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showsift.llm import markup
from showsift.llm.domain_classifier import DomainClassifier, fit_domain_classifier
from showsift.llm.exact_dedup import find_exact_duplicates
from showsift.llm.jaccard_join import jaccard_join
from showsift.llm.language_id import identify_languages
from showsift.llm.language_model import fit_language_model
from showsift.llm.line_dedup import drop_repeated_lines
from showsift.llm.mixing import MixConfig, plan_mix
from showsift.llm.packing import SequenceLimits, split_examples, pack
from showsift.llm.substring_dedup import remove_repeated_passages
from showsift.llm.token_counts import PieceCounter, count_tokens, aggregate_token_counts
from showsift.llm.token_files import read_token_files, write_token_files
from showsift.llm.tokenizing import ID_BYTES, Vocabulary, tokenize, vocabulary_path
from showsift.sources import filesystem, scratch

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
WORD_PIECE_FILE = "piece_bpe_32k.model"

DOCUMENT_LIMITS = SequenceLimits(tokens=4096, segments=64, loss_tokens=4096)
INSTRUCTION_LIMITS = SequenceLimits(tokens=4096, segments=16, loss_tokens=3072)

DOMAIN_WEIGHTS = {"prose": 0.95, "low_quality": 0.05, "toxic": 0.0}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.load(vocabulary_path(TOKENIZER_FILE, tokenizer_dir), END_ID)


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Fit a classifier for the ``DOMAIN_WEIGHTS`` domains from ``labels``. Toxicity takes precedence over quality."""
    domain_expr = "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'low_quality' WHEN quality = 1 THEN 'prose' END"
    return fit_domain_classifier(
        docs,
        labels.selectExpr("doc_id", f"{domain_expr} AS domain"),
        list(DOMAIN_WEIGHTS),
    )


def split_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and split documents into chunks that fit ``DOCUMENT_LIMITS``, with their ``ids`` and a checksum."""
    examples = tokenize(
        docs.select("doc_id", "text"), load_production_vocabulary(tokenizer_dir)
    )
    metadata_exprs = [
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "example_tokens AS doc_tokens",
        "loss_tokens",
    ]
    return split_examples(examples, DOCUMENT_LIMITS).selectExpr(
        "doc_id", *metadata_exprs, "ids"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents; return each document's line counts and output text hash."""
    deduplicated = drop_repeated_lines(
        read_table(spark, data_dir, "documents"),
        min_chars=20,
        min_documents=3,
        keep="last",
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the retained copy."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has either a ``doc_id`` or a ``page_id``.

    Pages use their markup and URL as additional signals. Documents use only their source, in place of a
    host; their ``lang`` column is used to fit the model, not as a signal for prediction.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        markup.extract_visible_text(F.col("html")).alias("text"),
        markup.extract_host(F.col("url")).alias("host"),
        markup.extract_declared_language(F.col("html")).alias("declared"),
    )
    texts = docs.selectExpr("doc_id", "text", "source AS host").unionByName(
        pages, allowMissingColumns=True
    )
    model = fit_language_model(docs)
    return identify_languages(
        texts,
        model,
        ["doc_id", "page_id"],
        host=F.col("host"),
        declared=F.col("declared"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences; return their positions, with checksums instead of ids."""
    chunks = split_documents(read_table(spark, data_dir, "documents"))
    return pack(chunks.drop("ids"), DOCUMENT_LIMITS).drop("loss_tokens")


def packed_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each assistant response with its preceding prompt, masking the prompt from the loss.

    Returns one row per chunk. Input is deduplicated on (conv_id, turn), keeping the greatest (role, text).
    """
    message = F.max(F.struct("role", "text")).alias("said")
    turns = (
        read_table(spark, data_dir, "conversations")
        .groupBy("conv_id", "turn")
        .agg(message)
    )
    turns = scratch.materialize(
        tokenize(
            turns.select("conv_id", "turn", "said.*"), load_production_vocabulary()
        )
    )
    prompts = turns.filter("NOT role <=> 'assistant'").selectExpr(
        "conv_id", "turn + 1 AS turn", "ids AS prompt"
    )
    responses = turns.filter("role = 'assistant'").join(
        prompts, ["conv_id", "turn"], "left"
    )
    examples = responses.withColumn(
        "ids", F.concat(F.coalesce("prompt", F.lit(b"")), "ids")
    )
    chunks = split_examples(
        examples, INSTRUCTION_LIMITS, prompt_tokens=F.octet_length("prompt") / ID_BYTES
    )
    chunk_metadata = chunks.select(
        "conv_id",
        "turn",
        "start",
        "length",
        "loss_tokens",
        F.crc32("ids").alias("ids_crc32"),
    )
    return pack(chunk_metadata, INSTRUCTION_LIMITS, keys=["conv_id", "turn"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages found in earlier documents; return each document's word counts and output text hash."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), width=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.9 over 3-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    ).documents


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's links (Jaccard >= 0.8, 5-word shingles) to distinguish templates from transitive chains."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"),
        width=5,
        threshold=0.8,
        count_links=True,
    ).documents


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "text"
    )
    return count_tokens(
        docs, PieceCounter.from_sentencepiece(vocabulary_path(WORD_PIECE_FILE))
    )


def token_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate token counts by source and language, for setting data mixture weights."""
    return aggregate_token_counts(word_piece_counts(spark, data_dir), "source", "lang")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and read back each one's position, length and checksum."""
    output_dir = scratch.new_scratch_dir(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        load_production_vocabulary(),
        output_dir,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count for a mix of 95% prose, 5% low-quality and no toxic text."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_quality_classifier(docs, read_table(spark, data_dir, "labels"))
    return plan_mix(docs, classifier, MixConfig(DOMAIN_WEIGHTS, max_rate=4))
