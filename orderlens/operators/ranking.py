"""Ranks, running sums and exact quantiles without sending a whole group to one task.

A window ordered over a whole table or over one very large group (a customer with a
third of all lines, one of two classes) runs in a single task.  These helpers split
the order into coarse buckets whose boundaries are fixed or taken from a bounded
sketch, run the window inside each (group, bucket), total each bucket, and add the
totals of the earlier buckets back through a small offsets table.  The result equals
the single-window answer exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

_UNB = Window.unboundedPreceding

#: Large groups are cut into blocks of at least this fraction of all rows.
MOST_BLOCKS = 4096


def log_bucket(v, per_e: int = 64) -> Column:
    """A monotone integer bucket of a number: floor(per_e * ln(1 + |v|)) with the sign.

    Roughly 1,800 buckets per sign cover magnitudes up to 1e12, each 1.6% wide, which
    bounds the distinct money amounts (whole cents) that share a bucket.
    """
    v = F.col(v) if isinstance(v, str) else v
    pos = F.floor(F.log1p(v) * per_e)
    neg = -F.floor(F.log1p(-v) * per_e) - 1
    return F.when(v >= 0, pos).otherwise(neg).cast("long")


def sketch_buckets(df: DataFrame, value: str, out: str = "_coarse", n_buckets: int = 256,
                   accuracy: int = 10000) -> DataFrame:
    """Adds `out`, the index of `value` among approximate quantile boundaries.

    The boundaries come from a fixed-size quantile sketch (at most `n_buckets` numbers
    reach the driver), so each bucket holds about 1/n_buckets of the rows whatever
    the value distribution.  Buckets are monotone in the value; nulls get bucket -1.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.agg(F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("b")).first()
    bounds = sorted({float(x) for x in (row["b"] or []) if x is not None})
    splits = [float("-inf"), *bounds, float("inf")]
    if len(splits) < 3:
        return df.withColumn(out, F.when(F.col(value).isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("long"))
    tmp = "_sketch_in"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    res = b.transform(df.withColumn(tmp, F.col(value).cast("double"))).drop(tmp)
    return res.withColumn(out, F.when(F.col(value).isNull(), F.lit(-1)).otherwise(F.col(out)).cast("long"))


def bucket_offsets(df: DataFrame, group_cols: Sequence[str], coarse: str, sums: dict[str, Column],
                   group_totals: bool = False) -> DataFrame:
    """Per group and `coarse` value, `_off_<name>`: each sum over the group's earlier coarse values.

    With `group_totals` also the group's grand total as `<name>_total`.
    """
    per_bucket = df.groupBy(*group_cols, coarse).agg(*[F.sum(c).alias(f"_tot_{n}") for n, c in sums.items()])
    w_off = Window.partitionBy(*group_cols).orderBy(coarse).rowsBetween(_UNB, -1)
    cols = [F.coalesce(F.sum(f"_tot_{n}").over(w_off), F.lit(0)).alias(f"_off_{n}") for n in sums]
    if group_totals:
        w_all = Window.partitionBy(*group_cols)
        cols += [F.sum(f"_tot_{n}").over(w_all).alias(f"{n}_total") for n in sums]
    return per_bucket.select(*group_cols, coarse, *cols)


def running_totals(df: DataFrame, group_cols: Sequence[str], coarse: str, order: Sequence[Column],
                   sums: dict[str, Column], group_totals: bool = False,
                   block: int | None = None) -> DataFrame:
    """Inclusive running sums of `sums` within each group in (coarse, order) order.

    `coarse` names a non-null integer column that is monotone in the order and has a
    bounded number of values per group; `order` must break every tie inside a coarse
    bucket.  Adds one column per entry of `sums` and, with `group_totals`, the group's
    grand total as `<name>_total`.

    With `block`, for a single sum of whole numbers, groups with a total of up to `block` are summed
    in one window each and only larger ones are cut.  Where most groups are small, that spares a
    second shuffle of the rows.
    """
    group_cols = list(group_cols)
    if block:
        (name, number), = sums.items()
        whole = Window.partitionBy(*group_cols, "_blk")
        so_far = F.coalesce("_before", F.lit(0)) + F.sum(number).over(whole.orderBy(coarse, *order).rowsBetween(_UNB, Window.currentRow))
        total = [F.coalesce("_all", F.sum(number).over(whole)).alias(f"{name}_total")] if group_totals else []
        return with_halo_blocks(df, group_cols, coarse, 0, block, number).select(*df.columns, so_far.alias(name), *total)
    w_in = Window.partitionBy(*group_cols, coarse).orderBy(*order).rowsBetween(_UNB, Window.currentRow)
    inner = df.select("*", *[F.sum(c).over(w_in).alias(f"_in_{n}") for n, c in sums.items()])
    offsets = bucket_offsets(df, group_cols, coarse, sums, group_totals)
    out = inner.join(offsets, [*group_cols, coarse])
    for n in sums:
        out = out.withColumn(n, F.col(f"_off_{n}") + F.col(f"_in_{n}")).drop(f"_off_{n}", f"_in_{n}")
    return out


def sequence_number(df: DataFrame, group_cols: Sequence[str], coarse: str, order: Sequence[Column],
                    out: str = "seq", group_size: bool = False) -> DataFrame:
    """1-based position of each row within its group in (coarse, order) order."""
    res = running_totals(df, group_cols, coarse, order, {out: F.lit(1).cast("long")}, group_totals=group_size)
    return res


def with_halo_blocks(df: DataFrame, group_cols: Sequence[str], coarse: str, halo: int, block: int = 1 << 16,
                     number: Column | None = None) -> DataFrame:
    """Cuts groups of more than `block` rows into blocks of about that size for windowed work.

    Blocks begin and end between two values of `coarse`, an integer column that is monotone in the
    window's order.  The values that hold the last `halo` rows before a block are also copied,
    flagged `_halo`, into it, so a window reaching `halo` rows back sees the same rows as over the
    whole group.  Partition the window by (group, `_blk`), order it by `coarse` first, and drop the
    `_halo` rows afterwards.  Rows without a group are left out.

    A row counts as `number` rows, one by default.  In groups that were cut, `_before` tells how many
    come before the row's block and `_all` how many the group has.

    Only the list of blocks is joined to the rows, so they are shuffled once, by the window.  Blocks
    grow with very large tables: the list never has more than 2 * `MOST_BLOCKS` entries.
    """
    if halo > block:
        raise ValueError("halo must not exceed the block size")
    number = F.lit(1).cast("long") if number is None else number
    buckets = bucket_offsets(df, group_cols, coarse, {"n": number}, group_totals=True)
    rows = buckets.where("_off_n = 0").agg(F.sum("n_total")).scalar()
    size = F.greatest(F.lit(block), F.ceil(rows / MOST_BLOCKS))
    # A value's rows end where the next value's begin, so the previous value of each one that begins within reach counts.
    in_order = Window.partitionBy(*group_cols).orderBy("_off_n")
    reach = F.min("_previous").over(in_order.rangeBetween(1 - halo, 0)) if halo else F.col(coarse)
    keys = {c: f"_in_{c}" for c in group_cols}
    blocks = (buckets.where(F.col("n_total") > size)
              .withColumn("_previous", F.lag(coarse).over(in_order))
              .withColumn("_reach", F.coalesce(reach, coarse))
              .groupBy(*[F.col(c).alias(k) for c, k in keys.items()], F.floor(F.col("_off_n") / size).alias("_blk"))
              .agg(F.min("_reach").alias("_reach"), F.min(coarse).alias("_first"), F.max(coarse).alias("_last"),
                   F.min("_off_n").alias("_before"), F.max("n_total").alias("_all")))
    within = [F.col(c) == F.col(k) for c, k in keys.items()] + [F.col(coarse).between(F.col("_reach"), F.col("_last"))]
    for c in group_cols:
        df = df.where(F.col(c).isNotNull())
    return (df.join(F.broadcast(blocks), within, "left")
            .withColumn("_halo", F.coalesce(F.col(coarse) < F.col("_first"), F.lit(False)))
            .drop(*keys.values(), "_reach", "_first", "_last"))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, block: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation per group (repeats kept, nulls skipped).

    For n values x_0 <= ... <= x_(n-1) and h = (n - 1) p the answer is
    x_floor(h) + (h - floor(h)) (x_(floor(h)+1) - x_floor(h)).  Values are first counted
    per distinct value (a combinable aggregate), positions come from bucketed running
    sums, and the two values around each h are picked by an aggregate, so no task ever
    holds a whole large group.  One row per group with one column per probability.
    `block` is for many groups, most of them small: see `running_totals`.
    """
    group_cols = list(group_cols)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    # Missing values are dropped after they are counted: a filter on them would reach the scan and keep
    # its shuffle from being shared with a caller that also needs the other rows.
    known = F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double"))
    vals = df.groupBy(*group_cols, value).agg(F.count_if(known).alias("_cnt")).where("_cnt > 0")
    vals = vals.withColumn("_vb", log_bucket(F.col(value).cast("double")))
    pos = running_totals(vals, group_cols, "_vb", [F.col(value)], {"_cum": F.col("_cnt")}, group_totals=True, block=block)
    start = F.col("_cum") - F.col("_cnt")
    end = F.col("_cum") - 1
    n = F.col("_cum_total")
    aggs = []
    for i, p in enumerate(probs):
        h = (n - 1).cast("double") * F.lit(float(p))
        k = F.floor(h)
        k1 = F.least(k + 1, n - 1)
        aggs += [
            F.max(F.when((start <= k) & (k <= end), F.col(value).cast("double"))).alias(f"_lo{i}"),
            F.max(F.when((start <= k1) & (k1 <= end), F.col(value).cast("double"))).alias(f"_hi{i}"),
            F.max(h - k).alias(f"_fr{i}"),
        ]
    agg = pos.groupBy(*group_cols).agg(*aggs)
    return agg.select(*group_cols, *[
        (F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(names[i])
        for i in range(len(probs))])


def global_position(df: DataFrame, order: Sequence[str], out: str = "position", zero_based: bool = True,
                    n_buckets: int = 256) -> DataFrame:
    """Position of every row in the total order of `order` over the whole table.

    The leading sort column is cut into sketch buckets so the window runs per bucket.
    `order` must be a total order (end it with a unique id).
    """
    lead = order[0]
    with_b = sketch_buckets(df, lead, "_pb", n_buckets)
    res = sequence_number(with_b.withColumn("_g", F.lit(0)), ["_g"], "_pb",
                          [F.col(c) for c in order], out=out)
    if zero_based:
        res = res.withColumn(out, F.col(out) - 1)
    return res.drop("_g", "_pb")


def text_bucket(col, n_bytes: int = 3) -> Column:
    """A bucket of a string that is monotone in binary order: its first bytes as a number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.rpad(F.hex(F.substring(c, 1, n_bytes)), 2 * n_bytes, "0"), 16, 10).cast("long")


def split_roles(df: DataFrame, key_text: Column, order: Sequence[Column], coarse: Column, test: Column,
                group_cols: Sequence[str] = (), validation_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds `role`: 2 for test rows, and among the others the last `validation_share`
    in `order` (per group) 1 (validation), the rest 0 (training).

    `coarse` must be monotone in `order` with a bounded number of values per group, and groups must
    be few.  Counts per coarse value tell where each group's training rows end, so only the rows of
    that one value are put in order.
    """
    groups = list(group_cols) or ["_g0"]
    base = df.withColumns({"_test": test, "_cb": coarse, "_g0": F.lit(0)}).where(F.col("_test").isNotNull())
    earlier = Window.partitionBy(*groups).orderBy("_cb").rowsBetween(_UNB, -1)
    sizes = base.where(~F.col("_test")).groupBy(*groups, "_cb").agg(F.count("*").alias("_n")).select(
        *groups, "_cb", "_n", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.floor(F.sum("_n").over(Window.partitionBy(*groups)) * F.lit(1.0 - validation_share) + F.lit(1e-9)).alias("_most"))
    ends = sizes.where((F.col("_before") < F.col("_most")) & (F.col("_most") <= F.col("_before") + F.col("_n"))).select(
        *groups, F.col("_cb").alias("_end"), (F.col("_most") - F.col("_before")).alias("_rest"))
    placed = base.join(F.broadcast(ends), groups, "left")
    split = ~F.col("_test") & F.coalesce(F.col("_cb") == F.col("_end"), F.lit(False))
    whole = placed.where(~split).withColumn("role", F.when(F.col("_test"), 2).when(F.col("_cb") < F.col("_end"), 0).otherwise(1))
    position = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return (whole.unionByName(placed.where(split).withColumn("role", F.when(position <= F.col("_rest"), 0).otherwise(1)))
            .select(*df.columns, "role"))


def ordered_keys(df: DataFrame, order: Sequence[str], coarse: Column, wanted: Sequence[tuple[Column, Callable[[int], int]]]) -> list[Row | None]:
    """For each (condition, place): the values of `order` in the row at that place, from 1, among the rows that meet the condition.

    `place` gets the number of such rows; None stands for places before the first.  `coarse` must be
    monotone in `order` with a bounded number of values; only rows that share it with a wanted one are put in order.
    """
    df = df.withColumn("_cb", coarse)
    counts = df.groupBy("_cb").agg(*(F.count_if(c).alias(f"n{i}") for i, (c, _) in enumerate(wanted))).orderBy("_cb").collect()
    spots = []
    for i, (_, place) in enumerate(wanted):
        left = place(sum(r[f"n{i}"] for r in counts))
        for r in counts if left > 0 else []:
            if left <= r[f"n{i}"]:
                spots.append((i, r["_cb"], left))
                break
            left -= r[f"n{i}"]
    found = {}
    if spots:
        asked = F.filter(F.array(*(F.when(wanted[i][0] & (F.col("_cb") == b), F.struct(F.lit(i).alias("i"), F.lit(n).alias("n"))) for i, b, n in spots)),
                         lambda x: x.isNotNull())
        near = df.where(F.col("_cb").isin([b for _, b, _ in spots])).select(*order, F.explode(asked).alias("_a"))
        at = near.withColumn("_at", F.row_number().over(Window.partitionBy("_a.i").orderBy(*order)))
        found = {r["i"]: r for r in at.where("_at = _a.n").select("_a.i", *order).collect()}
    return [found.get(i) for i in range(len(wanted))]
