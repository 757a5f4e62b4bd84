"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last keep the
columns of documents.  Between stages the result is written as Parquet to the cluster's
shared folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.common import documents
from orderlens.llm.line_dedup import without_repeated_lines
from orderlens.llm.mixing import mixed_documents
from orderlens.llm.packing import pack_documents
from orderlens.llm.quality import good_documents
from orderlens.llm.simhash_dedup import distinct_documents
from orderlens.session import checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one occurrence of lines that repeat across documents."""
    return without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: four-word shingles, at most four differing bits."""
    return distinct_documents(docs, words=4, distance=4)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each source up or down to its target weight, in short passages so that small sources get their share."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the mix into sequences of 2,048 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [("quality", keep_good), ("lines", drop_repeated_lines), ("near copies", drop_near_copies), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs, folder = documents(spark, data_dir), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES[:-1]:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)
