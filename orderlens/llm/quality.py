"""Document quality from weak labels.

Eight simple rules vote good, bad or nothing on every document.  Expectation-maximisation
over the counts of vote patterns estimates how far each rule can be trusted, without any
true labels.  The resulting probabilities label a bounded sample of documents, on which a
linear scorer over hashed word shapes is trained; it then scores every whole text.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import documents, prepare, texts

#: The most frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset("""the of and to in is that for it with as was on be at by this
der die das und ist in den von zu mit sich auf für ein eine nicht
le la les de des et un une est en que pour dans qui sur du
el los las y que en un una por con del se su al es para""".encode().split())
RULES = 8
SHAPE = bytes(97 if 97 <= c < 123 or c >= 128 else 65 if 65 <= c < 91 else 48 if 48 <= c < 58 else c for c in range(256))
PLAIN = bytes(c for c in range(256) if chr(c).isalnum() or c >= 128 or c in b" \t\n\r\x0b\x0c.,;:!?'\"()-")


def votes(text: str) -> int:
    """The rules' votes as digits base 3: 0 bad, 1 good, 2 no opinion."""
    raw = text.encode("utf-8")
    words = raw.split()
    n = max(1, len(words))
    letters = raw.translate(SHAPE)
    low, high, digits = letters.count(b"a"), letters.count(b"A"), letters.count(b"0")
    marks = len(raw.translate(None, PLAIN)) / max(1, len(raw))
    common = Counter(words)
    stop = sum(k for w, k in common.items() if w.lower() in STOP_WORDS) / n
    lone = sum(k for w, k in common.items() if len(w) < 3 and not w.isalnum() and w[0] < 128) / n
    most = max(common.values(), default=0) / n
    exclaimed = raw.count(b"!") / n
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    lines = [x for x in text.split("\n") if x.strip()]
    own = [
        0 if marks > 0.05 else 2,
        0 if high > 0.3 * (low + high) else 2,
        0 if lone > 0.15 else 2,
        0 if stop < 0.02 and n > 20 else 1 if stop > 0.1 and again < 0.2 else 2,
        0 if digits > 0.2 * len(raw) else 2,
        0 if again > 0.2 or most > 0.25 and n > 20 else 2,
        0 if exclaimed > 0.3 else 2,
        0 if len(lines) > 4 and len(set(lines)) < 0.5 * len(lines) or not words else 2,
    ]
    return sum(v * 3 ** i for i, v in enumerate(own))


def features(text: str, width: int) -> dict[int, float]:
    """Hashed shares of word shapes (first sign, last three, letters and digits as classes), of repeats, and a constant."""
    raw = text.encode("utf-8")
    words, exact = raw.translate(SHAPE).split(), raw.split()
    shapes = Counter([w[:1] + w[-3:] for w in words])
    shapes[b"again"] = sum(a == b for a, b in zip(exact, exact[1:]))
    shapes[b"common"] = sum(w in STOP_WORDS for w in exact)
    out: dict[int, float] = {0: 1.0}
    for s, k in shapes.items():
        i = 1 + zlib.crc32(s) % (width - 1)
        out[i] = out.get(i, 0.0) + k / len(words)
    return out


def trust_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """P(good) of each vote pattern, by expectation-maximisation over each rule's rates in either class."""
    digits = patterns[:, None] // 3 ** np.arange(RULES) % 3
    good = np.clip((digits == 1).sum(1) - 2.0 * (digits == 0).sum(1), -1, 1) * 0.4 + 0.5
    one = np.eye(3)[digits]
    for _ in range(rounds):
        share = (counts * good).sum() / counts.sum()
        rate = [np.einsum("p,prv->rv", counts * g, one) + 1 for g in (good, 1 - good)]
        rate = [r / r.sum(axis=1, keepdims=True) for r in rate]
        score = [np.einsum("prv,rv->p", one, np.log(r)) for r in rate]
        new = 1 / (1 + np.exp(np.clip(score[1] - score[0], -50, 50)) * (1 - share + 1e-6) / (share + 1e-6))
        if abs(new - good).max() < 1e-9:
            break
        good = new
    return good


def fit_linear(rows: list[dict[int, float]], good: np.ndarray, width: int, steps: int = 400) -> np.ndarray:
    """Weights of a damped logistic regression on soft labels (Adam on the whole sample)."""
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate([np.fromiter(r.keys(), np.int64, len(r)) for r in rows])
    value = np.concatenate([np.fromiter(r.values(), np.float64, len(r)) for r in rows])
    w, m, v = np.zeros(width), np.zeros(width), np.zeros(width)
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(at, weights=value * w[column], minlength=len(rows)), -30, 30)))
        g = np.bincount(column, weights=value * (p - good)[at], minlength=width) / len(rows) + 1e-6 * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.2 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-9)
    return w


def text_score(weights: np.ndarray, text: str) -> float:
    """Probability that the text is good; 0 for a text without words."""
    if not text.strip():
        return 0.0
    return float(1 / (1 + np.exp(-sum(weights[i] * x for i, x in features(text, len(weights)).items()))))


def fit_scorer(docs: DataFrame, sample_rows: int = 20_000, width: int = 4096) -> tuple[dict[int, float], np.ndarray]:
    """The rules' joint belief in each vote pattern of all documents, and the linear scorer's weights.

    The scorer learns from about `sample_rows` documents chosen by hash.
    """
    prepare(docs.sparkSession)

    def vote(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array([votes(t) for t in b.column("text").to_pylist()], pa.int32())], ["doc_id", "votes"])

    cast = texts(docs).mapInArrow(vote, "doc_id long, votes int")
    found = cast.groupBy("votes").count().toPandas()  # at most 3**8 patterns
    belief = dict(zip(found["votes"].tolist(), trust_rules(found["votes"].to_numpy(), found["count"].to_numpy()).tolist())) if len(found) else {}
    part = min(1_000_000, int(sample_rows / max(1, found["count"].sum()) * 1_000_000) + 1)

    def learn(batches):
        for b in batches:
            own = [t for t in b.column("text").to_pylist() if t.strip()]
            rows = [features(t, width) for t in own]
            yield pa.RecordBatch.from_arrays([pa.array([list(r) for r in rows], pa.list_(pa.int32())), pa.array([list(r.values()) for r in rows], pa.list_(pa.float32())),
                                              pa.array([belief[votes(t)] for t in own], pa.float64())], ["column", "value", "good"])

    chosen = texts(docs).where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part).select("text")
    sample = chosen.mapInArrow(learn, "column array<int>, value array<float>, good double").toArrow()
    weights = np.zeros(width)
    if sample.num_rows:
        rows = [dict(zip(c, v)) for c, v in zip(sample.column("column").to_pylist(), sample.column("value").to_pylist())]
        weights = fit_linear(rows, sample.column("good").to_numpy(), width)
    return belief, weights


def quality_scores(docs: DataFrame, **options) -> DataFrame:
    """doc_id, votes, weak_good (the rules' joint belief), score and predicted (1: good) of every document.

    Votes, trust in the rules and scores cover all documents; `options` are those of
    `fit_scorer`.  Null and empty texts score 0 and are bad.  Repeated rows are scored
    alike; an empty table gives an empty result.
    """
    belief, weights = fit_scorer(docs, **options)

    def rate(batches):
        for b in batches:
            text = b.column("text").to_pylist()
            score = [text_score(weights, t) for t in text]
            own = [votes(t) for t in text]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(own, pa.int32()), pa.array([belief[v] for v in own], pa.float64()), pa.array(score, pa.float64()),
                 pa.array([int(s >= 0.5) for s in score], pa.int32())], ["doc_id", "votes", "weak_good", "score", "predicted"])

    return texts(docs).mapInArrow(rate, "doc_id long, votes int, weak_good double, score double, predicted int")


def good_documents(docs: DataFrame, **options) -> DataFrame:
    """docs without the documents that the classifier rejects; columns as in docs.

    Every row is judged by its own text where it lies, so no text is shuffled and rows
    that share a doc_id don't decide about each other.
    """
    _, weights = fit_scorer(docs, **options)

    @F.pandas_udf("boolean")
    def good(text: pd.Series) -> pd.Series:
        return pd.Series([text_score(weights, t) >= 0.5 for t in text], dtype=bool)

    return docs.where(good(F.coalesce("text", F.lit(""))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole documents table."""
    return quality_scores(documents(spark, data_dir))
