"""Finds secrets in texts: known formats by pattern, unknown ones by a battery of randomness tests.

Every long run of key characters outside the known formats is tested in its inferred encoding
(hex, letters, base 32, 36, 62 or 64): chi-squared uniformity over the alphabet, runs above and
below the alphabet's median, and serial correlation, combined into one probability.  It
discounts how much likelier the run is as a random key than as ordinary text or as a name in a
program.  Spans are reported where this evidence keeps the false-discovery rate within each
length class.  Everything is made of built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import documents, prepare, texts

#: Patterns of known formats and the group whose length decides.
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2)
ACCESS = (r"AKIA[A-Z0-9]{14,}", 0)
HEX = (r"[0-9a-f]{16,}", 0)
#: Runs long enough to be tested, and the alphabets they may be written in.
RUN = (r"[A-Za-z0-9+/_=-]{20,}", 0)
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ALPHABETS = {"[0-9a-f]+|[0-9A-F]+": DIGITS + "abcdef", "[a-z]+": LOWER, "[A-Z]+": UPPER, "[A-Z2-7]+=*": UPPER + "234567",
             "[a-z0-9]+": LOWER + DIGITS, "[A-Z0-9]+": UPPER + DIGITS, "[A-Za-z]+": UPPER + LOWER, "[A-Za-z0-9]+": UPPER + LOWER + DIGITS,
             ".*": UPPER + LOWER + DIGITS + "+/"}
SPAN = "array<struct<start:long,end:long,value:string>>"
#: Pieces that names are made of, and the chance that a character begins a new one (of five kinds).
PIECE, NEXT_PIECE = "[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+|[^a-zA-Z0-9]", 0.2
#: Per cent of each letter, a to z, in ordinary text.
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.3, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.2, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.3, 2.0, 0.2)


def find_spans(text: Column, pattern: tuple[str, int]) -> Column:
    """All leftmost matches as start and end (code points) and the deciding group."""
    regex, group = pattern
    gaps = F.regexp_extract_all(text, F.lit(rf"(?s)(.*?)(?:(?:{regex})|\z)"), F.lit(1))
    whole, value = (F.regexp_extract_all(text, F.lit(regex), F.lit(g)) for g in (0, group))
    found = F.zip_with(F.zip_with(F.slice(gaps, F.lit(1), F.size(whole)), whole, lambda g, w: F.struct(F.length(g).alias("gap"), F.length(w).alias("size"))),
                       value, lambda x, v: F.struct(x["gap"].alias("gap"), x["size"].alias("size"), v.alias("value")))
    none = F.array().cast(SPAN)
    begin = lambda at: F.struct(at.alias("at"), none.alias("out"))

    def add(done, x):
        start = done["at"] + x["gap"]
        end = start + x["size"]
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value")))).alias("out"))

    # Places add up block by block, as appending to one long list copies it for every match.
    spans = F.aggregate(blocks(found), F.array(begin(F.lit(0).cast("long"))),
                        lambda done, own: F.concat(done, F.array(F.aggregate(own, begin(F.element_at(done, -1)["at"]), add))),
                        lambda done: F.flatten(F.transform(done, lambda x: x["out"])))
    return F.when(F.regexp_like(text, F.lit(regex)), spans).otherwise(none)


def bound(value: Column, use) -> Column:
    """use(value), with the value computed once even where `use` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def blocks(items: Column, size: int = 128) -> Column:
    """An array cut into arrays of `size` items."""
    return bound(items, lambda own: F.transform(F.sequence(F.lit(0), F.floor((F.size(own) - 1) / size).cast("int")),
                                                lambda i: F.slice(own, i * size + 1, F.lit(size))))


def outside(spans: Column, known: list[Column]) -> Column:
    """The spans that overlap none of the known ones (arrays in order of place, searched by blocks)."""
    meet = lambda first, last, r: (first["start"] < r["end"]) & (r["start"] < last["end"])
    taken = F.concat(*(F.filter(blocks(k), lambda b: F.size(b) > 0) for k in known))
    return bound(taken, lambda own: F.filter(spans, lambda r: ~F.exists(
        own, lambda b: meet(F.element_at(b, 1), F.element_at(b, -1), r) & F.exists(b, lambda k: meet(k, k, r)))))


def encoded(value: Column, letters: str) -> Column:
    """The value in the alphabet's own characters, without padding."""
    return F.lower(value) if len(letters) == 16 else F.translate(value, "-_=", "+/")


def randomness(value: Column) -> Column:
    """log10 of the chance that a random key of the inferred encoding fails the three tests as clearly as this value.

    The squared deviations of chi-squared, runs and serial correlation add up to a chi-squared
    variable of three degrees of freedom, whose upper tail is bounded in closed form.
    """
    result = F.lit(0.0)
    for regex, letters in reversed(ALPHABETS.items()):
        size, mean, spread = len(letters), (len(letters) + 1) / 2, (len(letters) ** 2 - 1) / 12

        def deviations(own):
            n = F.greatest(F.size(own["place"]), F.lit(2))
            squares = F.aggregate(F.array(*map(F.lit, letters)), F.lit(0.0), lambda a, c: a + F.pow(n - F.length(F.replace(own["text"], c, F.lit(""))), F.lit(2)))
            products = F.zip_with(F.slice(own["place"], F.lit(1), n - 1), F.slice(own["place"], F.lit(2), n - 1), lambda a, b: a * b)
            uniform = (squares * size / n - n - (size - 1)) / math.sqrt(2 * (size - 1))
            return F.pow(uniform, F.lit(2)) + bound(products, lambda p: F.pow((2 * F.size(F.filter(p, lambda x: x < 0)) - (n - 1)) / F.sqrt(n - 1), F.lit(2))
                                                    + F.pow(F.aggregate(p, F.lit(0.0), lambda a, b: a + b) / spread, F.lit(2)) / n)

        places = lambda text: F.struct(
            text.alias("text"), F.transform(F.split(text, ""), lambda c: F.instr(F.lit(letters), c) - mean).alias("place"))
        x = bound(bound(encoded(value, letters), places), deviations)
        chance = bound(x, lambda x: F.least(F.log10(1 + F.sqrt(2 * x / math.pi)) - x / 2 * math.log10(math.e), F.lit(0.0)))
        result = F.when(F.regexp_like(value, F.lit(f"^(?:{regex})$")), chance).otherwise(result)
    return result


def key_proof(value: Column) -> Column:
    """log10 of how much likelier the value is as a random key of its encoding than as ordinary text.

    Text reaches a proof of t with a chance of at most 10^-t.  Text consists of pieces (words in
    lower case, capitalised or in capitals, numbers, signs), with letters as frequent as usual.
    """
    own = F.translate(value, "=", "")
    n, size = F.length(own), F.lit(math.log10(64))
    for regex, letters in reversed(ALPHABETS.items()):
        size = F.when(F.regexp_like(value, F.lit(f"^(?:{regex})$")), math.log10(len(letters))).otherwise(size)
    pieces = F.regexp_count(own, F.lit(PIECE))
    chances = F.array(*(F.lit(math.log10(p / sum(LETTERS))) for p in LETTERS), *[F.lit(-1.0)] * 10)
    of = lambda c: F.coalesce(F.get(chances, F.instr(F.lit(LOWER + DIGITS), c) - 1), F.lit(math.log10(1 / 4)))
    text = F.aggregate(F.split(F.lower(own), ""), F.lit(0.0), lambda a, c: a + of(c))
    return -n * size - text - pieces * math.log10(NEXT_PIECE / 5) - (n - pieces) * math.log10(1 - NEXT_PIECE)


def secret_spans(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """doc_id and the spans of each kind: assign, access, hex and random (none of which overlaps the others).

    Null and empty texts have no spans; repeated rows give repeated result rows; an empty
    table gives an empty result; further columns play no part.
    """
    prepare(docs.sparkSession)
    place = lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))
    found = texts(docs).select("doc_id", *(find_spans(F.col("text"), p).alias(k) for k, p in
                                           (("assign", ASSIGN), ("access", ACCESS), ("hex", HEX), ("runs", RUN))))
    tested = found.select(
        "doc_id", F.transform(F.filter("assign", lambda x: F.length(x["value"]) >= 12), place).alias("assign"),
        F.transform("access", place).alias("access"), F.transform("hex", place).alias("hex"), "runs").select(
        "doc_id", "assign", "access", "hex", F.transform(outside(F.col("runs"), [F.col("assign"), F.col("access"), F.col("hex")]), lambda x: F.struct(
            x["start"].alias("start"), x["end"].alias("end"), F.greatest(key_proof(x["value"]) + randomness(x["value"]), F.lit(0.0)).alias("proof"),
            F.floor(F.log2(F.length(x["value"]))).alias("size"))).alias("runs")).checkpoint()
    # False-discovery control within each length class, from counts by rounded proof: a small table at any size.
    tally = (tested.select(F.explode("runs").alias("r")).groupBy("r.size", F.least(F.floor("r.proof"), F.lit(40)).alias("proof")).count().collect())
    least = {}
    for size in {r["size"] for r in tally}:
        own = {r["proof"]: r["count"] for r in tally if r["size"] == size}
        all_runs = sum(own.values())
        least[size] = next((t for t in range(1, 41) if all_runs * 10.0 ** -t <= false_share * sum(n for p, n in own.items() if p >= t)), None)
    passes = lambda r: F.coalesce(*(F.when(r["size"] == s, r["proof"] >= t) for s, t in least.items() if t is not None), F.lit(False))
    return tested.select("doc_id", "assign", "access", "hex", F.transform(F.filter("runs", passes), place).alias("random"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest of the known formats' spans, and all spans of every document."""
    kinds = ("assign", "access", "hex", "random")

    def ordered(kind: str) -> Column:
        number = F.lit(kinds.index(kind))
        return F.transform(kind, lambda x: F.struct(x["start"].alias("start"), number.alias("kind"), x["end"].alias("end")))

    def listed(own) -> Column:
        name = F.array(*map(F.lit, kinds))
        return F.array_join(F.transform(F.array_sort(F.concat(*map(ordered, own))), lambda x: F.concat_ws(
            ":", F.get(name, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")

    return secret_spans(documents(spark, data_dir)).select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds[:3]), F.sha2(listed(kinds[:3]), 256).alias("base_sha256"),
        listed(kinds).alias("spans"))
