"""Convert raw documents to packed training sequences in five stages, each writing a Parquet table.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the ``documents`` schema; extra input
columns are ignored regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showsift.llm.jaccard_join import drop_near_duplicates
from showsift.llm.language_id import filter_by_language_confidence
from showsift.llm.language_model import fit_language_model
from showsift.llm.line_dedup import drop_repeated_lines
from showsift.llm.mixing import MixConfig, mix
from showsift.llm.packing import pack
from showsift.llm.queries import (
    DOCUMENT_LIMITS,
    DOMAIN_WEIGHTS,
    split_documents,
    fit_quality_classifier,
    read_table,
)
from showsift.session import build_session
from showsift.sources import filesystem, scratch

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` and drop documents whose text is null, has no letters or matches no corpus language.

    Rows are classified independently, including duplicates and rows with a null id, ``lang`` or ``source``.
    """
    _configure_python_workers(spark)
    model = fit_language_model(read_table(spark, data_dir, "documents"))
    return filter_by_language_confidence(
        docs.select(DOCUMENT_COLUMNS), model, host=F.col("source")
    )


def remove_boilerplate(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines shared by at least three documents, keeping them only in the first document.

    Documents left null or blank are dropped. Duplicate rows count as one document; null-id rows keep their lines.
    """
    deduped_df = drop_repeated_lines(
        docs.select(DOCUMENT_COLUMNS), keep="first"
    ).filter(F.col("text").rlike(r"\S"))
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (Jaccard >= 0.8 on 5-word shingles).

    Duplicate rows are kept once. Rows with a null id or no words are always kept.
    """
    _configure_python_workers(spark)
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, threshold=0.8)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep prose and downsample low-quality and toxic text to their target weights, without upsampling.

    Null and blank texts are dropped. Null-id rows are sampled normally; duplicates are kept or dropped together.
    """
    classifier = fit_quality_classifier(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return mix(
        docs.select(DOCUMENT_COLUMNS), classifier, MixConfig(DOMAIN_WEIGHTS, max_rate=1)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize, chunk and pack into 4,096-token sequences. Return one row per chunk with its ``ids`` and position.

    Every row is packed, including duplicates and null-id rows. Null text yields only the end-of-document token.
    """
    _configure_python_workers(spark)
    return pack(split_documents(docs), DOCUMENT_LIMITS)


def _configure_python_workers(spark: SparkSession) -> None:
    """Prepare the executors for a stage that runs in Python workers alongside the JVM.

    The operators process a few megabytes of text at a time, so cap the session's Arrow batch size to match.
    A JVM holds on to heap allocated in earlier stages until a full garbage collection, so request one.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        parallelism = spark.sparkContext.defaultParallelism
        spark.range(0, parallelism, 1, parallelism).selectExpr(
            "java_method('java.lang.System', 'gc')"
        ).collect()


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Tables are written to ``output_dir``, which defaults to a new directory in the cluster's shared scratch space.
    Stages whose output already exists are skipped, so an interrupted run can resume.
    """
    output_dir = output_dir or scratch.new_scratch_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table_path = filesystem.join(output_dir, name)
        if not filesystem.exists(spark, table_path):
            staging_path = f"{table_path}.draft-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            filesystem.publish(spark, staging_path, table_path)
        docs = spark.read.parquet(table_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="where each stage leaves its table")
    options = parser.parse_args()
    packed_df = run(build_session(), options.data_dir, options.output_dir)
    packed_df.agg(
        F.count_distinct("sequence_id").alias("sequences"),
        F.sum("length").alias("tokens"),
    ).show()


if __name__ == "__main__":
    main()
