"""Exact de-duplication with a two-pass counting Bloom filter.

Pass one reads the texts once, keeps a 32-byte digest of each, and marks two slots of a
counting filter per digest.  Pass two tests every digest against the slots hit at least
twice: a text whose slots were hit once is certainly unique and passes straight through;
only the others are shuffled and compared by their whole digest.

The filter holds 16 slots per row up to `max_slots` (8 MiB as bits, the most that is ever
broadcast).  Beyond that more unique rows take the shuffle, and results stay exact.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import documents, prepare, texts

CHUNK = 1 << 16


def _digests(batches):
    """SHA-256 of each text without its white space, and the text's code points."""
    for b in batches:
        text = b.column("text").to_pylist()
        sha = [hashlib.sha256(t.encode("utf-8").translate(None, b" \t\n\x0b\x0c\r")).digest() for t in text]
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id"), pa.array(sha, pa.binary()), pa.array([len(t) for t in text], pa.int64())],
            ["doc_id", "sha", "points"])


def _slots(column, slots: int) -> np.ndarray:
    """Two filter slots for each digest, as an array of shape (rows, 2)."""
    raw = np.frombuffer(b"".join(column.to_pylist()), dtype="<u8").reshape(-1, 4)
    return (raw[:, :2] % np.uint64(slots)).astype(np.int64)


def repeated_slots(keys: DataFrame, slots: int) -> np.ndarray:
    """Flags of the slots that at least two digests hit; tasks send sparse slot lists, merged slice by slice."""

    def mark(batches):
        found = [_slots(b.column("sha"), slots).ravel() for b in batches if b.num_rows]
        if found:
            slot, n = np.unique(np.concatenate(found), return_counts=True)
            edges = np.flatnonzero(np.diff(slot // CHUNK)) + 1
            parts = list(zip(np.split(slot, edges), np.split(n, edges)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(s[0]) // CHUNK for s, _ in parts], pa.int32()),
                 pa.array([(s % CHUNK).astype("<u2").tobytes() for s, _ in parts], pa.binary()),
                 pa.array([np.minimum(k, 2).astype("u1").tobytes() for _, k in parts], pa.binary())],
                ["chunk", "slot", "hits"])

    def merge(table: pa.Table) -> pa.Table:
        hits = np.zeros(CHUNK, np.int64)
        for s, k in zip(table.column("slot").to_pylist(), table.column("hits").to_pylist()):
            hits[np.frombuffer(s, "<u2")] += np.frombuffer(k, "u1")
        return pa.table({"chunk": pa.array([table.column("chunk")[0].as_py()], pa.int32()),
                         "bits": pa.array([np.packbits(hits > 1).tobytes()], pa.binary())})

    marked = keys.select("sha").mapInArrow(mark, "chunk int, slot binary, hits binary")
    flags = np.zeros(slots, bool)
    for r in marked.groupBy("chunk").applyInArrow(merge, "chunk int, bits binary").toLocalIterator():
        flags[r["chunk"] * CHUNK:(r["chunk"] + 1) * CHUNK] = np.unpackbits(np.frombuffer(r["bits"], "u1"))
    return flags


def exact_duplicates(docs: DataFrame, slots_per_row: int = 16, max_slots: int = 1 << 26) -> DataFrame:
    """One row per document with the copy that stays in its group of equal texts.

    Texts are equal when identical without white space.  Of equal texts the longest
    original stays, then the smallest doc_id.  Null texts count as empty and are equal to
    each other; repeated rows are copies like any other (all rows of the kept doc_id say
    kept); an empty table gives an empty result; further columns play no part.
    """
    spark = docs.sparkSession
    prepare(spark)
    keys = texts(docs).mapInArrow(_digests, "doc_id long, sha binary, points long").checkpoint()
    wanted = max(CHUNK, keys.count() * slots_per_row)
    slots = min(max_slots, 1 << (wanted - 1).bit_length())
    packed = spark.sparkContext.broadcast(np.packbits(repeated_slots(keys, slots)))

    def test(batches):
        flags = packed.value
        for b in batches:
            s = _slots(b.column("sha"), slots)
            hit = (flags[s >> 3] >> (7 - (s & 7)).astype("u1") & 1).all(axis=1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(hit)], [*b.schema.names, "maybe"])

    tested = keys.mapInArrow(test, "doc_id long, sha binary, points long, maybe boolean")
    out = ["doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
           F.lower(F.hex("sha")).alias("text_sha256")]
    unique = tested.where("not maybe").select("*", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    again = tested.where("maybe")
    groups = again.groupBy("sha").agg(
        F.min(F.struct((-F.col("points")).alias("p"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"))
    return unique.select(*out).unionByName(again.join(groups, "sha").select(*out))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over the whole documents table."""
    return exact_duplicates(documents(spark, data_dir))
