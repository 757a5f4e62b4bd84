"""What the text operators share: reading documents, checkpoints, Arrow batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir, ship_package

#: White space between words, as a Java regular-expression class body; a word is a run of anything else.
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"


def prepare(spark: SparkSession) -> None:
    """Shared checkpoints, this package on the executors, and Arrow batches bounded in bytes (long texts)."""
    checkpoint_dir(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(32 << 20))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, text (null: empty) and the named further columns; other columns play no part."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def row_key() -> Column:
    """64-bit hash of a row's doc_id and text: tells documents apart whose ids repeat or are null; equal rows share it."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
