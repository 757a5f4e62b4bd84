"""Quality rules whose thresholds follow the data.

A few counts of every text (symbols, capitals, repeated lines and words, word length) become
shares.  Mergeable quantile sketches hold how each share is spread within a language and
source; a text far outside its own group's quartiles is rejected.  Small groups borrow the
merged sketch of their language, or of everything.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import documents, prepare, texts

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
CAPITALS = bytes(range(65, 91))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
#: Each measure, and the least distance from the quartiles at which a text can be rejected.
#: Repeats count against a few more lines or words than there are: one repeated line says little in a short text.
MEASURES = {"symbol_share": ("n_symbols / n_words", 0.1), "capital_share": ("n_capitals / word_chars", 0.15),
            "dup_line_share": ("n_dup_lines / (n_lines + 5)", 0.3), "repeat_share": ("n_repeat_words / (n_words + 50)", 0.2),
            "word_length": ("word_chars / n_words", 2.0)}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    n = len(words)
    if n < 4:
        return 0
    first = {}
    word = np.array(list(map(first.setdefault, words, range(n))), np.int64)
    pair = np.unique(word[:-1] * n + word[1:], return_inverse=True)[1]
    _, window, times = np.unique(pair[:-1] * n + word[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[window] > 1)
    return len(np.unique(np.concatenate([again, again + 1, again + 2])))


def count_text(text: bytes) -> tuple[int, ...]:
    """The COUNTS of one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, BLANKS).decode("utf-8")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), len(text) - len(text.translate(None, CAPITALS)))


def judged_documents(docs: DataFrame, fence: float = 4.0, least_rows: int = 200, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """One row per document with its counts and measures, base_failed, the measures it fails and whether it is kept.

    Texts of under `least_words` words, or with over `most_repeated` per cent of words in repeated
    windows, fail outright.  Another is rejected if a measure lies more than `fence` times the
    quartiles' distance beyond them.  Groups of under `least_rows` rows use their language's
    quartiles, and languages as small those of all rows.  Null and empty texts have no words and
    fail; null languages and sources are groups of their own; repeated rows count each time; an
    empty table gives an empty result; further columns play no part.
    """
    prepare(docs.sparkSession)

    def count(batches):
        for b in batches:
            found = [count_text(t) for t in b.column("text").cast(pa.binary()).to_pylist()]
            columns = zip(*found) if found else ([],) * len(COUNTS)
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in ("doc_id", "lang", "source")), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", "lang", "source", *COUNTS])

    counted = texts(docs, "lang", "source").mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = counted.withColumn("base_failed", failed).withColumns(
        {m: F.when(F.col("n_words") > 0, F.expr(e)) for m, (e, _) in MEASURES.items()}).checkpoint()
    groups = measured.where("not base_failed and n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)).checkpoint()
    merged = [F.sum("rows").alias("rows"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]

    def quartiles(sketches: DataFrame, name: str, least: int = least_rows) -> DataFrame:
        ends = F.struct(*(F.kll_sketch_get_quantile_double(m, F.array(F.lit(0.25), F.lit(0.75))).alias(m) for m in MEASURES))
        return sketches.select(*(c for c in ("lang", "source") if c in sketches.columns), F.when(F.col("rows") >= least, ends).alias(name))

    own, language = quartiles(groups, "own"), quartiles(groups.groupBy("lang").agg(*merged), "language")
    whole = quartiles(groups.agg(*merged), "ends", 1).first()["ends"]
    rest = F.struct(*(F.lit(whole and whole[m]).cast("array<double>").alias(m) for m in MEASURES))
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    limits = (own.join(language, same(own, language, "lang"), "left").drop(language["lang"])
              .select("lang", "source", F.coalesce("own", "language", rest).alias("ends")))
    beyond = lambda m, least: (F.greatest(F.col(f"ends.{m}")[0] - F.col(m), F.col(m) - F.col(f"ends.{m}")[1])
                               > F.greatest(F.lit(least), fence * (F.col(f"ends.{m}")[1] - F.col(f"ends.{m}")[0])))
    fails = F.array_compact(F.array(*(F.when(beyond(m, least), m) for m, (_, least) in MEASURES.items())))
    return (measured.join(limits, same(measured, limits, "lang", "source"), "left").drop(limits["lang"], limits["source"])
            .withColumn("fails", fails).withColumn("kept", ~F.col("base_failed") & (F.size("fails") == 0)).drop("ends"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judged_documents(documents(spark, data_dir)).select("doc_id", *COUNTS[:5], "base_failed", "kept", "fails")
