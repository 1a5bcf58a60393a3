"""Store intermediate results in the shared directory configured by ``spark.checkpoint.dir``.

Nothing is stored on executor-local disk, so completed results survive executor loss.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from showsift.errors import ShowsiftError
from showsift.sources import filesystem


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation in a plan that reads them several times."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a large DataFrame as compressed Parquet within a ``with`` block to allow column pruning.

    The data is written to a new directory that is deleted on exit. Materialize any result needed after the block.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_dir(spark)
    rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        staging_dir, compression="zstd"
    )
    try:
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        hadoop_fs, path = filesystem.resolve(spark, staging_dir)
        hadoop_fs.delete(path, True)


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return filesystem.join(_get_scratch_root(spark), f"showsift-{uuid.uuid4().hex}")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*])?", sc.master):
            raise ShowsiftError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="showsift-"))
    return sc.getCheckpointDir()
