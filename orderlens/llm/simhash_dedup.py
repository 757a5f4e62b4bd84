"""Near duplicates by SimHash, found by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most 2h bits share a variant that lies within h bits of
both.  Every distinct fingerprint therefore emits all variants within h bits.  Variants
are dealt to buckets by their leading bits; since a fingerprint's variants in one bucket
follow from the fingerprint and the bucket number, only the fingerprint travels, and the
bucket's task writes the variants out.  Fingerprints that share a variant are linked to
the first of them, so a large group costs one link per member and no list of pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import documents, prepare, row_key, texts
from orderlens.operators.density import connected_components


def fingerprint(text: str, words: int = 4) -> int:
    """64 bits; a bit is 1 if set in over half of the XXH64 values (seed 42) of all word shingles."""
    found = text.encode("utf-8").lower().split()
    if not found:
        return 0
    joined, size = b" ".join(found), np.fromiter(map(len, found), np.int64, len(found))
    start = np.cumsum(size + 1) - size - 1
    end = (start + size)[min(words, len(found)) - 1:].tolist()
    start, ones, digest = start.tolist(), np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(end), 1 << 16):
        h = np.array([digest(joined[a:b], 42) for a, b in zip(start[at:at + (1 << 16)], end[at:at + (1 << 16)])], "<u8")
        ones += np.unpackbits(h.view("u1")).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(end)).view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """doc_id, row (its key) and fingerprint (the 64 bits as a signed long)."""

    def run(batches):
        for b in batches:
            marks = np.array([fingerprint(t, words) for t in b.column("text").to_pylist()], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("row"), pa.array(marks)], ["doc_id", "row", "fingerprint"])

    return texts(docs, row_key().alias("row")).mapInArrow(run, "doc_id long, row long, fingerprint long")


def flips(bits: int, most: int) -> list[np.ndarray]:
    """For each count up to `most`: the masks that flip so many of the lowest bits."""
    return [np.array([sum(1 << i for i in c) for c in combinations(range(bits), k)], "u8") for k in range(most + 1)]


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs' connected groups as links from each other member to the group's smallest."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, label = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        low, old = np.minimum(label[x], label[y]), label.copy()
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        label = label[label]
        if (label == old).all():
            rest = label != np.arange(len(nodes))
            return nodes[label[rest]], nodes[rest]


def shared_variants(marks: np.ndarray, prefix: int, lead: int, half: int, room: int = 1 << 22):
    """Links between fingerprints with a common variant that starts with the `lead` bits of prefix."""
    masks = flips(64 - lead, half)
    away = np.bitwise_count((marks >> np.uint64(64 - lead)) ^ np.uint64(prefix))
    size = sum(int((away == k).sum()) * sum(map(len, masks[:half - k + 1])) for k in range(half + 1))
    if size > room and lead < 40:  # write out the variants part by part
        near = marks[away <= half]
        parts = [shared_variants(near, 2 * prefix + i, lead + 1, half, room) for i in (0, 1)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    low = np.uint64((1 << (64 - lead)) - 1)
    variants, origins = [], []
    for k in range(half + 1):
        own = marks[away == k]
        flip = np.concatenate(masks[:half - k + 1])
        variants.append(((own & low)[:, None] ^ flip).ravel())
        origins.append((own, len(flip)))
    variant = np.concatenate(variants)
    ordered = np.sort(variant)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return marks[:0], marks[:0]
    seen = np.zeros(1 << 20, bool)
    seen[twice & np.uint64((1 << 20) - 1)] = True
    maybe = np.flatnonzero(seen[variant & np.uint64((1 << 20) - 1)])
    maybe = maybe[twice[np.minimum(np.searchsorted(twice, variant[maybe]), len(twice) - 1)] == variant[maybe]]
    origin, base = np.empty(len(maybe), "u8"), 0
    for own, n in origins:
        here = (maybe >= base) & (maybe < base + len(own) * n)
        origin[here] = own[(maybe[here] - base) // n] if len(own) else 0
        base += len(own) * n
    order = np.lexsort((origin, variant[maybe]))
    variant, origin = variant[maybe][order], origin[order]
    first = np.concatenate([[True], variant[1:] != variant[:-1]])
    a, b = origin[first][np.cumsum(first) - 1], origin
    near = (a != b) & (np.bitwise_count(a ^ b) <= 2 * half)
    return forest(a[near], b[near])


def near_pairs(marks: DataFrame, distance: int = 4, per_task: int = 1 << 23) -> DataFrame:
    """Links a, b that connect all fingerprints reachable over steps of at most `distance` differing bits."""
    if distance % 2:
        raise ValueError("distance must be even: both sides cover half of it")
    half, n = distance // 2, marks.count()
    variants = n * sum(map(len, flips(64, half)))
    lead = min(24, max(4, (variants // per_task).bit_length()))
    reach = np.concatenate(flips(lead, half)).tolist()
    bucket = F.shiftrightunsigned("fingerprint", 64 - lead)

    def link(table: pa.Table) -> pa.Table:
        own = np.unique(table.column("fingerprint").to_numpy().view("u8"))
        a, b = shared_variants(own, table.column("bucket")[0].as_py(), lead, half)
        return pa.table({"a": a.view("i8"), "b": b.view("i8")})

    return (marks.select("fingerprint", F.explode(F.transform(F.array(*map(F.lit, reach)), lambda m: bucket.bitwiseXOR(m.cast("long")))).alias("bucket"))
            .groupBy("bucket").applyInArrow(link, "a long, b long").distinct())


def grouped(marks: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint with the first document (missing: id is null, doc_id, row) of all that are reachable from it."""
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    first = marks.groupBy("fingerprint").agg(F.min(place).alias("first")).checkpoint()
    links = near_pairs(first.select("fingerprint"), distance).checkpoint()
    both = links.union(links.select("b", "a")).distinct().toDF("src", "dst").checkpoint()
    label = connected_components(both.select(F.col("src").alias("_node")).distinct(), both)
    linked = first.join(label, first["fingerprint"] == label["_node"]).select("fingerprint", "first", "_label")
    least = linked.groupBy("_label").agg(F.min("first").alias("least"))
    return (first.join(linked.join(least, "_label").select("fingerprint", "least"), "fingerprint", "left")
            .select("fingerprint", F.coalesce("least", "first").alias("first")))


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable.

    Null texts and texts without words have fingerprint zero, linked like any other; texts
    of fewer words than a shingle are one shingle.  Repeated rows give repeated result rows;
    an empty table gives an empty result; further columns play no part.
    """
    prepare(docs.sparkSession)
    marks = fingerprints(docs, words).checkpoint()
    return marks.join(grouped(marks, distance), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def distinct_documents(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """docs with one document of each near-duplicate group: the smallest doc_id, null ids last.

    Texts decide, not ids: different texts stay even if they share a doc_id or have none.
    Further columns are kept, whatever their names.
    """
    prepare(docs.sparkSession)
    kept = grouped(fingerprints(docs, words).checkpoint(), distance).select("first.row").distinct()
    return docs.select(F.struct("*").alias("doc"), row_key().alias("row")).join(kept, "row").dropDuplicates(["row"]).select("doc.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole documents table."""
    return near_duplicates(documents(spark, data_dir))
