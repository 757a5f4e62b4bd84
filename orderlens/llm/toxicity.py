"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: lower case, look-alike letters of other alphabets and digits that
stand for letters become plain letters, punctuation becomes blanks.  The lexicon is learned
from labelled documents: word beginnings and whole words found in toxic documents far more
often than chance allows, weighted by their log odds.  Hits inside exception phrases do
not count.  The hits' weight, normalised by the text's length, gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import documents, prepare, texts

#: Look-alike letters of the Cyrillic and Greek alphabets with the Latin letters they pass for.
LOOKALIKES = dict(zip("асеіјорхуѕԁһӏαεικονρτυχ", "aceijopxysdhlaeikovptux"))
#: Digits that stand for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
#: Phrases in which a lexicon word is harmless.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "idiot proof", "scum line", "pond scum", "disgusting taste")

BLANKS = {c: " " for c in [*range(128), *range(0x2010, 0x2070)] if not chr(c).isalnum()}
FOLD = BLANKS | {ord(k): v for k, v in (LOOKALIKES | DIGITS).items()}


def fold(text: str) -> str:
    """The text as blank-separated plain words, with a blank at either end."""
    text = text.lower()
    if "@" in text or "$" in text:
        text = re.sub(r"[@$](?=[^\W\d_])", lambda m: "a" if m[0] == "@" else "s", text)
    return f" {' '.join(text.translate(FOLD).split())} "


def word_patterns(word: str) -> list[str]:
    """The beginnings of a word that may enter the lexicon, and the whole word."""
    return [f" {word[:n]}" for n in range(4, min(8, len(word) - 1) + 1)] + [f" {word} "]


def learn_lexicon(labelled: DataFrame, size: int = 5000) -> dict[str, float]:
    """Patterns of toxic documents with their weights, from rows of text and toxic.

    Documents that share the smallest hash of their three-word passages count once, so that
    a group of copies can't pass for independent evidence.  A pattern must be unlikelier to arise by
    chance than one in a thousand among all patterns tried.
    """

    def words(batches):
        for b in batches:
            own = [fold(t).split() for t in b.column("text").to_pylist()]
            key = [min(xxhash.xxh64_intdigest(" ".join(ws[i:i + 3])) >> 1 for i in range(max(1, len(ws) - 2))) for ws in own]
            own = [sorted(set(ws)) for ws in own]
            yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), b.column("toxic"), pa.array(own, pa.list_(pa.string()))],
                                             ["key", "toxic", "words"])

    def count(batches):
        counts = {0: Counter(), 1: Counter()}
        for b in batches:
            for ws, y in zip(b.column("words").to_pylist(), b.column("toxic").to_pylist()):
                counts[y].update({p for w in ws for p in word_patterns(w)})
        found = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *(pa.array([counts[y][p] for p in found], pa.int64()) for y in (1, 0))],
                                         ["pattern", "bad", "good"])

    docs = labelled.select("text", "toxic").mapInArrow(words, "key long, toxic int, words array<string>").dropDuplicates(["key", "toxic"]).checkpoint()
    n = {r["toxic"]: r["count"] for r in docs.groupBy("toxic").count().collect()}
    if not n.get(0) or not n.get(1):
        return {}
    share = n[1] / (n[0] + n[1])
    counted = (docs.mapInArrow(count, "pattern string, bad long, good long").groupBy("pattern")
               .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad >= 3").checkpoint())
    both, part = F.col("bad") + F.col("good"), lambda k, p: F.when(k > 0, k * F.log(k / ((F.col("bad") + F.col("good")) * p))).otherwise(0.0)
    proof = part(F.col("bad"), share) + part(F.col("good"), 1 - share)
    least = math.log(max(1, counted.count())) + math.log(1000)
    found = counted.where((F.col("bad") / both > share) & (proof > least)).withColumn("proof", proof)
    weights: dict[str, float] = {}
    for r in found.orderBy(F.desc("proof"), F.length("pattern"), "pattern").limit(size).collect():
        p = r["pattern"]
        if not any(p.startswith(q) or q.startswith(p) for q in weights):
            weights[p] = math.log((r["bad"] + 0.5) / (n[1] + 1)) - math.log((r["good"] + 0.5) / (n[0] + 1))
    return weights


def matcher(weights: dict[str, float], exceptions: Sequence[str] = EXCEPTIONS):
    """A function from a text to the weight of its hits over the logarithm of its length in words."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for p, w in weights.items():
        found.add_word(p, (len(p), w))
    for p in exceptions:
        found.add_word(fold(p), (len(fold(p)), 0.0))
    found.make_automaton()

    def rate(text: str) -> float:
        text = fold(text)
        hits = [(end - n + 1, end, w) for end, (n, w) in found.iter(text)] if len(found) else []
        safe = [(a, b) for a, b, w in hits if not w]
        total = sum(w for a, b, w in hits if w and not any(x <= a and b <= y for x, y in safe))
        return total / math.log(3 + text.count(" "))

    return rate


def calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly damped logistic regression."""
    a, v = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ v, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.eye(2) * 0.1, a.T @ (y - p) - 0.1 * v)
        v += step
        if abs(step).max() < 1e-8:
            break
    return float(v[0]), float(v[1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out, max_labelled: int = 30_000) -> DataFrame:
    """doc_id, held_out, score and predicted for every document, learned from labels outside held_out.

    At most about `max_labelled` labelled rows, chosen by hash, are learned from; every whole
    text is scored.  Null and empty texts have no hits and get the lowest score; without
    labels of both kinds every score is 0; repeated rows are scored alike; of contradicting
    labels the toxic one counts; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    prepare(spark)
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).where(~held_out)
    part = min(1.0, max_labelled / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    labelled = texts(docs).join(sample, "doc_id").select("text", "toxic")
    weights = learn_lexicon(labelled)

    def rate(batches):
        own = matcher(weights)
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([own(t) for t in b.column("text").to_pylist()], pa.float64()), *b.columns[1:]],
                                             ["rate", *b.schema.names[1:]])

    slope, intercept = 0.0, -30.0
    if weights:
        seen = labelled.mapInArrow(rate, "rate double, toxic int").toPandas()
        slope, intercept = calibrate(seen["rate"].to_numpy(), seen["toxic"].to_numpy())
    scored = texts(docs).select("text", "doc_id").mapInArrow(rate, "rate double, doc_id long")
    score = 1 / (1 + F.exp(-(F.col("rate") * slope + intercept)))
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, chosen by doc_id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return toxicity_scores(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"), held_out)
