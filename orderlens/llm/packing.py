"""Packing tokenised documents into sequences by hierarchical best fit.

Documents become pieces of at most `capacity` tokens.  Groups of a few thousand pieces are
packed by best fit, largest first; bins that hardly have room left are done.  The others
travel on as single items, are regrouped into fewer groups, and are packed again until one
small group is left or regrouping stops helping.  No task ever sees more than one group.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import documents, prepare, texts

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = "<|endoftext|>"
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
MEMBERS = pa.list_(pa.struct([(c.split()[0], pa.int32() if c.endswith("int") else pa.int64()) for c in PIECE.split(", ")]))


class Ids:
    """Token ids of whole texts as little-endian 32-bit bytes, remembering the words already met.

    A single blank before a non-blank always starts a new token, so texts are cut there and
    equal words are encoded once.  Texts where blanks meet other white space, or that hold
    the end marker, are encoded in one go.  The memory holds at most `limit` words.
    """

    def __init__(self, folder: str, limit: int = 400_000):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.bpe = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END: len(ranks)})
        self.known, self.limit, self.odd = {}, limit, re.compile(r"[ ]\s|[ ]\Z|" + re.escape(END))

    def encode(self, text: str) -> bytes:
        if self.odd.search(text):
            return np.array(self.bpe.encode(text, allowed_special="all"), "<u4").tobytes()
        words = text.split(" ")
        words[1:] = [" " + w for w in words[1:]]
        known = self.known
        for w in {w for w in words if w not in known}:
            known[w] = np.array(self.bpe.encode_ordinary(w), "<u4").tobytes()
        out = b"".join([known[w] for w in words])
        if len(known) > self.limit:
            known.clear()
        return out


def cut_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int) -> DataFrame:
    """Pieces of each document's ids, closed by id 0; only the first piece of a cut document is shorter."""

    def cut(batches):
        ids = Ids(tokenizer_dir)
        for b in batches:
            rows = []
            for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                raw = ids.encode(text) + b"\0\0\0\0"
                n = len(raw) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc, i, s, e - s, zlib.crc32(raw[4 * s:4 * e])) for i, (s, e) in enumerate(zip(edges, edges[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(zip(*rows))] if rows
                else [pa.array([], pa.int32() if i == 1 else pa.int64()) for i in range(5)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts(docs).mapInArrow(cut, PIECE)


def best_fit(lengths: list[int], capacity: int) -> Iterator[tuple[int, list[int]]]:
    """Bins as (fill, indices of their items); each item goes where it leaves the least room, largest first."""
    by_room: dict[int, list[list[int]]] = {}
    rooms = 0  # bit r is set while a bin has room r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            members = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, members = capacity, []
        members.append(i)
        by_room.setdefault(room - n, []).append(members)
        rooms |= 1 << (room - n)
    for room, bins in by_room.items():
        for members in bins:
            yield capacity - room, members


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, group_rows: int = 4096,
                   nearly_full: float = 0.995) -> DataFrame:
    """Pieces with the sequence they lie in and their offset there.

    Null and empty texts are a piece of one token (the end id).  Repeated rows are packed
    like any other documents; an empty table gives an empty result; very long texts are cut
    into whole sequences that need no packing.  Further columns play no part.
    """
    spark = docs.sparkSession
    prepare(spark)
    pieces = cut_pieces(docs, tokenizer_dir, capacity).checkpoint()
    bins = f"fill long, members array<struct<{PIECE.replace(' ', ':').replace(',:', ',')}>>, tie long"

    def pack(table: pa.Table) -> pa.Table:
        fill, members, tie = (table.column(c).to_pylist() for c in ("fill", "members", "tie"))
        order = sorted(range(len(fill)), key=lambda i: (-fill[i], tie[i]))
        packed = [(total, [m for i in held for m in members[order[i]]], min(tie[order[i]] for i in held))
                  for total, held in best_fit([fill[i] for i in order], capacity)]
        return pa.table({"fill": pa.array([p[0] for p in packed], pa.int64()),
                         "members": pa.array([p[1] for p in packed], MEMBERS),
                         "tie": pa.array([p[2] for p in packed], pa.int64())})

    item = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    items = pieces.select(F.col("length").alias("fill"), F.array(item).alias("members"),
                          F.xxhash64("doc_id", "piece", "ids_crc32").alias("tie"))
    done, left = [items.where(F.col("fill") == capacity)], items.where(F.col("fill") < capacity)
    count = left.count()
    while count:
        groups = -(-count // group_rows)
        packed = (left.groupBy(F.pmod(F.xxhash64("tie", F.lit(groups)), F.lit(groups)).alias("group"))
                  .applyInArrow(pack, bins).checkpoint())
        full = F.col("fill") >= nearly_full * capacity
        rest = packed.where(~full).count()
        if groups == 1 or rest > 0.9 * count:  # all together, or regrouping joins hardly any more
            done.append(packed)
            break
        done.append(packed.where(full))
        left, count = packed.where(~full), rest
    sequences = reduce(DataFrame.unionByName, done).withColumn("sequence_id", F.monotonically_increasing_id())
    lengths = F.transform(F.slice("members", 1, F.col("at")), lambda m: m["length"])
    return (sequences.select("sequence_id", "members", F.posexplode("members").alias("at", "m"))
            .select("m.*", "sequence_id", F.when(F.col("at") == 0, F.lit(0).cast("long")).otherwise(
                F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b)).alias("offset")))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole documents table packed into sequences of 2,048 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_dir or os.environ["TOKENIZER_DIR"])
