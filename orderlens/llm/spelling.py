"""Groups spelling variants: words one edit apart, the rare one pointing to the frequent one.

Every word is cut into bigrams, ordered from rare to frequent over the vocabulary.  Its
prefix holds the three rarest; two of them that don't overlap, chosen by dynamic
programming for the least total frequency, are its pivots.  One edit spoils at most one
pivot, so the other is found again in the prefix of any word one edit away, at most one
place off.  What lies beyond that pivot, seen from the edit, is then equal in both words,
and the join compares only words that share it.  An edit distance check decides.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import prepare, texts

LETTER = "A-Za-zÀ-ÿ"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Distinct words that a task counts before it passes its counts on.
ROOM = 500_000


def vocabulary(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """word and n: how often each run of at least `least_length` Latin letters occurs, A-Z in lower case."""

    def count(batches):
        run, seen = re.compile(f"[{LETTER}]{{{least_length},}}"), Counter()
        listed = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
        for b in batches:
            for text in b.column("text").cast(pa.binary()).to_pylist():
                seen.update(run.findall(text.translate(LOWER).decode("utf-8")))
                if len(seen) > ROOM:
                    yield listed()
                    seen.clear()
        yield listed()

    return texts(docs).select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pivots_and_prefix(word: str, frequency: dict[str, int]) -> tuple[tuple[int, int], list[int]]:
    """Places of the word's two pivots, from left to right, and of all bigrams of its prefix.

    The prefix ends with the third rarest bigram; equally frequent ones are ordered by their
    letters, and all places of the last bigram belong to it.
    """
    grams = [(frequency[word[i:i + 2]], word[i:i + 2]) for i in range(len(word) - 1)]
    last = sorted(grams)[2]
    prefix = [i for i, g in enumerate(grams) if g <= last]
    left, best, waiting = None, None, []
    for i in prefix:
        while waiting and waiting[0] <= i - 2:  # bigrams that end before this one
            left = min(filter(None, (left, (grams[waiting[0]][0], waiting.pop(0)))))
        if left:
            pair = (left[0] + grams[i][0], left[1], i)
            best = min(best or pair, pair)
        waiting.append(i)
    return best[1:], prefix


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near, near_n: all ordered pairs of words exactly one edit apart; pairs may repeat.

    `words` has distinct words of four or more letters and their counts n.
    """
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    # At most the square of the alphabet's size, whatever the corpus.
    frequency = {r["gram"]: r["count"] for r in grams.groupBy("gram").count().collect()}
    sent = words.sparkSession.sparkContext.broadcast(frequency)

    def keys(as_pivot: bool):
        def make(batches):
            for b in batches:
                out = []
                for word, n in zip(b.column("word").to_pylist(), b.column("n").to_pylist()):
                    (left, right), prefix = pivots_and_prefix(word, sent.value)
                    if as_pivot:  # the edit lies behind the left pivot or before the right one
                        parts = [("<" + word[:left + 2]), (">" + word[right:])]
                        sizes = (len(word) - 1, len(word), len(word) + 1)
                    else:
                        parts = [p for i in prefix for p in ("<" + word[:i + 2], ">" + word[i:])]
                        sizes = (len(word),)
                    out += [(part, size, word, n) for part in parts for size in sizes]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else ([],) * 4, (
                    pa.string(), pa.int32(), pa.string(), pa.int64()))], ["part", "size", "word", "n"])

        return words.mapInArrow(make, "part string, size int, word string, n long")

    a, b = keys(True).alias("a"), keys(False).alias("b")
    near = (F.col("a.part") == F.col("b.part")) & (F.col("a.size") == F.col("b.size")) & (F.col("a.word") != F.col("b.word"))
    pairs = a.join(b, near & (F.levenshtein("a.word", "b.word", 1) == 1))
    sides = [F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{x}.n").alias("n"), F.col(f"{y}.word").alias("near"),
                      F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*sides)))


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """word, n, n_near, form, form_n and root of every frequent enough word of the texts.

    A word's form is its most frequent near word (ties: the first in code-point order) if
    that is `ratio` times as frequent as the word; else null.  Its root is found by
    following forms to the last one.  Null and empty texts have no words; repeated rows count
    each time; an empty table gives an empty result; further columns play no part.
    """
    if least_length < 4 or ratio < 2:
        raise ValueError("words need at least 4 letters, and forms must be at least twice as frequent")
    prepare(docs.sparkSession)
    words = vocabulary(docs, least_length).where(F.col("n") >= least_count).checkpoint()
    # A word's near words are bounded by its length and the alphabet.
    near = near_words(words).groupBy("word").agg(F.collect_set(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("near"))
    best = F.array_min("near")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce(F.size("near"), F.lit(0)).cast("long").alias("n_near"),
        F.when(-best["rank"] >= ratio * F.col("n"), F.struct(best["near"].alias("form"), (-best["rank"]).alias("form_n"))).alias("best"),
    ).select("word", "n", "n_near", "best.form", "best.form_n").checkpoint()
    # Each round doubles the steps followed; counts grow along them, so they are few and end.
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return found.join(steps.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
