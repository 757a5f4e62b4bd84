"""Data preparation: scaling, imputation, splits, rebalancing and encodings.

Fitted statistics (means, deviations, medians) are small per-column aggregates; they
reach the driver as numbers and go back into the plan as literals, so transforming a
table is a narrow projection with no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import is_test, split_hash
from orderlens.operators.ranking import exact_quantiles, global_position, running_totals

_HASH_BITS_BUCKETS = 50  # split hash has 60 bits; the top 10 bits give 1,024 order buckets


@dataclass
class StandardScale:
    """(x - mean) / population deviation; a constant column is divided by 1."""

    columns: list[str]
    mean: dict[str, float] = field(default_factory=dict)
    scale: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "StandardScale":
        aggs = []
        for c in columns:
            aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        mean = {c: row[f"m_{c}"] for c in columns}
        scale = {c: (row[f"s_{c}"] if row[f"s_{c}"] not in (None, 0.0) and not math.isnan(row[f"s_{c}"]) else 1.0)
                 for c in columns}
        return cls(list(columns), mean, scale)

    def column(self, c: str, src=None):
        src = F.col(c) if src is None else src
        return (src.cast("double") - F.lit(self.mean[c])) / F.lit(self.scale[c])

    def transform(self, df: DataFrame, suffix: str = "", keep: Sequence[str] | None = None) -> DataFrame:
        keep = list(keep) if keep is not None else [c for c in df.columns if c not in self.columns]
        return df.select(*keep, *[self.column(c).alias(c + suffix) for c in self.columns])

    def inverse(self, df: DataFrame, suffix: str = "", keep: Sequence[str] | None = None) -> DataFrame:
        keep = list(keep) if keep is not None else [c for c in df.columns if c not in
                                                    [x + suffix for x in self.columns]]
        return df.select(*keep, *[(F.col(c + suffix) * F.lit(self.scale[c]) + F.lit(self.mean[c])).alias(c)
                                  for c in self.columns])

    def to_rows(self) -> list[tuple[str, float, float]]:
        return [(c, float(self.mean[c]) if self.mean[c] is not None else None, float(self.scale[c]))
                for c in self.columns]


def minmax_scale(df: DataFrame, columns: Sequence[str], keep: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """(x - min) / (max - min); a constant column gives 0."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in columns],
                 *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in columns]).first()
    out = []
    for c in columns:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        if lo is None or hi == lo:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c + suffix))
        else:
            out.append(((F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)).alias(c + suffix))
    return df.select(*keep, *out)


def _long(df: DataFrame, columns: Sequence[str], as_double=None) -> DataFrame:
    as_double = as_double or (lambda c: F.col(c).cast("double"))
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_double(c).alias("value")) for c in columns])).alias("kv")
    ).select("kv.column_name", "kv.value")


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """Exact quantiles (linear interpolation) of several columns in one distributed pass."""
    names = [f"q{i}" for i in range(len(probs))]
    rows = exact_quantiles(_long(df, columns), ["column_name"], "value", probs, names).collect()
    got = {r["column_name"]: [r[n] for n in names] for r in rows}
    return {c: got.get(c, [None] * len(probs)) for c in columns}


def robust_scale(df: DataFrame, columns: Sequence[str], keep: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """(x - median) / (q75 - q25); an interquartile range of 0 is replaced by 1."""
    q = column_quantiles(df, columns, [0.25, 0.5, 0.75])
    out = []
    for c in columns:
        q25, med, q75 = q[c]
        iqr = (q75 - q25) if q75 is not None else None
        iqr = 1.0 if not iqr else iqr
        out.append(((F.col(c).cast("double") - F.lit(med)) / F.lit(iqr)).alias(c + suffix))
    return df.select(*keep, *out)


def _typed_lit(value, dtype: str):
    return F.lit(value).cast(dtype)


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict:
    """Most frequent non-null value per column, the smallest among equally frequent ones.

    Values are compared in a numeric encoding (dates as day numbers) that keeps their
    order; counting is a combinable aggregate and the pick is a top-1 per column.
    """
    types = dict(df.dtypes)

    def enc(c):
        return F.unix_date(F.col(c)).cast("double") if types[c] == "date" else F.col(c).cast("double")

    counts = _long(df, columns, enc).where(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value"))
    top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).collect()
    found = {r["column_name"]: r["value"] for r in top}
    return {c: found.get(c) for c in columns}


def impute(df: DataFrame, columns: Sequence[str], strategy: str) -> DataFrame:
    """Fill nulls of `columns` with the column mean, median, mode or zero, or drop such rows.

    Non-null values are unchanged and a column with no values stays null.  An unknown
    strategy raises ValueError.
    """
    types = dict(df.dtypes)
    columns = list(columns)
    if strategy == "drop":
        return df.dropna("any", subset=columns)
    if strategy == "zero":
        fills = {c: 0 for c in columns}
    elif strategy == "mean":
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
        fills = {c: row[c] for c in columns}
    elif strategy == "median":
        q = column_quantiles(df, columns, [0.5])
        fills = {c: q[c][0] for c in columns}
    elif strategy == "mode":
        fills = column_modes(df, columns)
    else:
        raise ValueError(f"unknown imputation strategy: {strategy!r}")
    out = []
    for c in df.columns:
        if c in fills and fills[c] is not None:
            if types[c] == "date":
                fill = F.date_from_unix_date(F.lit(int(fills[c])))
            else:
                fill = _typed_lit(fills[c], types[c])
            out.append(F.coalesce(F.col(c), fill).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def label_encode(df: DataFrame, col: str, out: str, keep: Sequence[str]) -> DataFrame:
    """Index of each value in the binary-sorted list of distinct values (null stays null).

    The vocabulary of a categorical column is small; it is numbered as a table and
    joined back (broadcast when small).
    """
    vocab = df.select(col).where(F.col(col).isNotNull()).distinct()
    vocab = vocab.select(col, (F.row_number().over(Window.orderBy(col)) - 1).cast("int").alias(out))
    return df.select(*keep, col).join(vocab, col, "left").select(*keep, col, out)


def holdout_split(df: DataFrame, id_col: str, share_percent: int = 20, seed: int = 42) -> DataFrame:
    """Adds is_test from the seeded hash of the row id (the standard split)."""
    return df.withColumn("is_test", is_test(F.col(id_col), share_percent, seed))


def stratified_split(df: DataFrame, id_col: str, label: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Within each class of `label`, the ceil(share x n) rows with smallest (hash, id) are test.

    Ranks come from bucketed running counts over the top bits of the hash, so a large
    class is never ranked in a single task.
    """
    h = split_hash(F.col(id_col), seed)
    ranked = running_totals(df.withColumn("_h", h).withColumn("_hb", F.shiftright("_h", _HASH_BITS_BUCKETS)),
                            [label], "_hb", [F.col("_h"), F.col(id_col)], {"_rank": F.lit(1).cast("long")},
                            group_totals=True)
    return ranked.withColumn("is_test", F.col("_rank") <= F.ceil(F.col("_rank_total") * F.lit(share))).drop(
        "_h", "_hb", "_rank", "_rank_total")


def validation_split(df: DataFrame, id_col: str, share: float = 0.2) -> DataFrame:
    """The last `share` of rows in id order are 'validation', the rest 'train'.

    With n rows, the first floor((1 - share) n) are 'train'.
    """
    n = df.count()
    n_train = math.floor((1.0 - share) * n + 1e-9)
    pos = global_position(df, [id_col], out="_pos")
    return pos.withColumn("part", F.when(F.col("_pos") < n_train, F.lit("train")).otherwise(F.lit("validation"))).drop("_pos")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """weight = n / (classes x class rows) for each class present."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("class_rows"))
    w = Window.partitionBy()
    return counts.select(label, "class_rows", (F.sum("class_rows").over(w) /
                                               (F.count(F.lit(1)).over(w) * F.col("class_rows"))).alias("weight"))


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def random_oversample(df: DataFrame, label: str, id_col: str, seed: int = 42) -> DataFrame:
    """Adds minority rows drawn with replacement until both classes have equal counts.

    Originals get copy = 0, drawn rows copy = 1.  Draw j picks minority row number
    hash(seed, j) mod m, joined on that number, so the draws spread over the cluster.
    """
    counts = class_counts(df, label)
    base = df.withColumn("copy", F.lit(0))
    if len(counts) < 2:
        return base
    (minority, m), (_, big) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    deficit = big - m
    if deficit == 0:
        return base
    spark = df.sparkSession
    mino = df.where(F.col(label) == F.lit(minority))
    h = split_hash(F.col(id_col), seed)
    numbered = running_totals(mino.withColumn("_h", h).withColumn("_hb", F.shiftright("_h", _HASH_BITS_BUCKETS))
                              .withColumn("_g", F.lit(0)),
                              ["_g"], "_hb", [F.col("_h"), F.col(id_col)], {"_idx": F.lit(1).cast("long")})
    numbered = numbered.withColumn("_idx", F.col("_idx") - 1).drop("_h", "_hb", "_g")
    draws = spark.range(deficit).select(F.pmod(split_hash(F.col("id"), seed + 1), F.lit(m)).alias("_idx"))
    extra = draws.join(numbered, "_idx").drop("_idx").withColumn("copy", F.lit(1))
    return base.unionByName(extra.select(*base.columns))


def target_encode(df: DataFrame, train: DataFrame, cat: str, label: str, out: str) -> DataFrame:
    """Mean training label of each category value, joined to every row (null if unseen)."""
    rates = train.groupBy(cat).agg(F.avg(F.col(label).cast("double")).alias(out))
    return df.join(rates, cat, "left")
