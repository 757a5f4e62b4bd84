"""Mixing sources to target weights by Sainte-Laguë apportionment.

Sources get whole blocks of equally many words by the highest quotients of their targets.
Small sources are cut into shorter blocks, so that they too come near their target.
Each source's quota is split over its shards (a few hundred documents each) with the
source's own divisor, and every shard takes its quota by seeded, evenly spaced selection
over its documents in hashed order.  Because the selection is a formula, a document's
share follows from its first and last word position; no block is ever materialised.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import WORD, documents, prepare


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words wanted of each source: by weight, at most `most` times its size, the excess reshared by weight."""
    target, free = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s > 0}
    left = share * sum(sizes)
    while free:
        total = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / total > most * sizes[i]}
        for i in full or free:
            target[i] = most * sizes[i] if full else left * weights[i] / total
        if not full:
            break
        left -= sum(target[i] for i in full)
        free -= full
    return target


def sainte_lague(votes: Sequence[float], seats: int) -> list[int]:
    """Seats by highest quotients vote / (2k + 1); ties go to the earlier party."""
    total = sum(votes)
    if total <= 0 or seats <= 0:
        return [0] * len(votes)
    divisor = total / max(1, seats - len(votes))  # a smaller house by the same method, then seat by seat
    won = [int(v / divisor + 0.5) if seats > 2 * len(votes) else 0 for v in votes]
    if sum(won) > seats:
        won = [0] * len(votes)
    queue = [(-v / (2 * w + 1), i) for i, (v, w) in enumerate(zip(votes, won)) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(won)):
        _, i = heapq.heappop(queue)
        won[i] += 1
        heapq.heappush(queue, (-votes[i] / (2 * won[i] + 1), i))
    return won


def block_size(words: int, most: int = 128) -> int:
    """Words in a block of a source: a power of two that gives it 64 blocks or more, `most` at most."""
    return min(most, 1 << max(0, (words // 64).bit_length() - 1))


def _chosen(position, blocks, quota, offset):
    """Blocks chosen before the given block number: quota of them, evenly spaced from a seeded offset."""
    return F.floor((position + offset) * quota / blocks) - F.floor(offset * quota / blocks)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2,
                block: int = 128, shard_rows: int = 512, seed: int = 7) -> DataFrame:
    """docs with size, source_size, target, taken and the block selection (copies, first, blocks, quota, offset, block).

    Sources are ranked by code point, null last; weights repeat along them.  taken counts
    the words the mix takes of a document, repeats included, at most `most` times its size.
    Null and empty texts have size 0 and nothing taken; repeated rows count as documents of
    their own; an empty table gives an empty result.  One row per source is gathered, never
    one per document.  Columns of docs with the names above are replaced.
    """
    spark = docs.sparkSession
    prepare(spark)
    # The plan holds one row per source, all of which were just gathered above: small enough to broadcast.
    own = ["size", "source_size", "target", "taken", "copies", "first", "blocks", "quota", "offset", "block"]
    docs = docs.drop(*own)
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    narrow = sized.select("source", "size")
    rows = narrow.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    rows.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8")))
    sizes = [r["words"] for r in rows]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(rows))], share, most)
    own_block = [block_size(s, block) for s in sizes]
    unit = min(own_block, default=1)  # divides every block
    quotas = sainte_lague(targets, round(sum(targets) / unit))
    plan = spark.createDataFrame(
        [(r["source"], s, float(t), float(most) if t >= most * s else q * unit / s, b, -(-r["n"] // shard_rows))
         for r, s, t, q, b in zip(rows, sizes, targets, quotas, own_block)],
        "_source string, source_size long, target double, _rate double, block long, _shards long")
    key = F.xxhash64(F.lit(seed), "doc_id", F.coalesce("text", F.lit("")))
    dealt = (sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_key", key).withColumn("_shard", F.pmod("_key", "_shards")))
    shard = Window.partitionBy("_source", "_shard")
    before = shard.orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    narrow = (dealt.withColumn("first", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .withColumn("_words", F.sum("size").over(shard))
              .withColumn("blocks", F.greatest(F.ceil(F.col("_words") / F.col("block")), F.lit(1)))
              .withColumn("_won", F.when(F.col("_rate") >= most, most * F.col("blocks")).otherwise(
                  F.least(F.round(F.col("_words") * F.col("_rate") / F.col("block")).cast("long"), most * F.col("blocks"))))
              .withColumn("copies", F.floor(F.col("_won") / F.col("blocks")))
              .withColumn("quota", (F.col("_won") % F.col("blocks")).cast("long"))
              .withColumn("offset", F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), "blocks")))

    def upto(word):
        at = F.floor(word / F.col("block"))
        picked = [_chosen(at + i, F.col("blocks"), F.col("quota"), F.col("offset")) for i in (0, 1)]
        return (picked[0] * F.col("block") + (picked[1] - picked[0]) * (word % F.col("block")))

    taken = F.col("copies") * F.col("size") + upto(F.col("first") + F.col("size")) - upto(F.col("first"))
    return narrow.withColumn("taken", taken.cast("long")).select(*docs.columns, *own)


def excerpt(text: str, first: int, blocks: int, quota: int, offset: int, block: int) -> str:
    """The words of a text that lie in chosen blocks, with the white space between them."""
    words, out = [m.span() for m in re.finditer(r"[^ \t-\r]+", text)], []
    at = 0
    while at < len(words):
        j = (first + at) // block
        upto = min(len(words), (j + 1) * block - first)
        if (j + 1 + offset) * quota // blocks > (j + offset) * quota // blocks:
            out.append(text[words[at][0]:words[upto][0] if upto < len(words) else len(text)])
        at = upto
    return "".join(out)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every taken copy as a document of its own, cut to the chosen words, columns as in docs."""
    numbers = ("first", "blocks", "quota", "offset", "block")

    @F.pandas_udf("string")
    def cut(text: pd.Series, first: pd.Series, blocks: pd.Series, quota: pd.Series, offset: pd.Series, block: pd.Series) -> pd.Series:
        return pd.Series([excerpt(t, *map(int, x)) for t, *x in zip(text, first, blocks, quota, offset, block)], dtype=object)

    # Other columns travel in one piece, whatever their names.
    used = ("doc_id", "text", "source")
    rest = [c for c in docs.columns if c not in used]
    mixed = mix_sources(docs.select(*used, F.struct(F.lit(0).alias("_"), *rest).alias("_rest")), **options).where("taken > 0")
    back = [F.col(c) if c in used else F.col("_rest").getField(c).alias(c) for c in docs.columns]
    part = F.col("taken") - F.col("copies") * F.col("size")
    whole = mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    some = mixed.where(part > 0)
    entire = some.where(part == F.col("size"))
    pieces = some.where(part < F.col("size")).withColumn("text", cut("text", *numbers))
    return whole.select(*back).unionByName(entire.select(*back)).unionByName(pieces.select(*back))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix of the documents table takes."""
    return mix_sources(documents(spark, data_dir).select("doc_id", "text", "source")).select(
        "doc_id", "source", "size", "source_size", "target", "taken")
