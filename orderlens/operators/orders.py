"""Order aggregates and joins: spend totals, per-category summaries, labels, feature tables.

Every aggregate groups on ids and uses combinable functions (count, sum, avg,
stddev, min, max, count distinct), so Spark pre-aggregates on the map side and a
customer with a large share of the lines never lands whole in one task.  Global
scalars (the latest date, quantile cut-offs) are single-row aggregates whose value
reaches the driver as a literal instead of a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import date_part_columns, month_on_circle, net_amount
from orderlens.operators.ranking import exact_quantiles
from orderlens.sources.tables import OrderTables, unique_details, unique_headers


def customer_spend(spend: DataFrame) -> DataFrame:
    """Per customer: lines, gross spend (discount ignored) and mean gross line value."""
    agg = spend.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("gross").cast("double").alias("total_spent"))
    return agg.withColumn("avg_order_value", F.col("total_spent") / F.col("total_orders"))


def cohort_retention(spend: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many of the cohort buy, and for how much.

    Lines shrink to one row per customer and month before anything else is shuffled; the
    cohort table itself has one row per pair of months.  Months without a buyer are filled in.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    bought = spend.where(F.col("order_date").isNotNull()).groupBy("customer_id", month.alias("month")).agg(F.sum("net").alias("net"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = (bought.select(first.alias("first"), "month", "net").groupBy("first", "month")
             .agg(F.count(F.lit(1)).alias("active"), F.sum("net").alias("net")).checkpoint())
    last = latest_date(cells, "month")
    grid = cells.where(F.col("first") == F.col("month")).select(
        "first", F.col("active").alias("customers"), F.explode(F.sequence("first", F.lit(last).cast("int"))).alias("month"))
    active = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(cells, ["first", "month"], "left").select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        (F.col("month") - F.col("first")).cast("int").alias("months_since"), "customers", active.alias("active_customers"),
        (active / F.col("customers")).alias("retention"), F.coalesce("net", F.lit(0.0)).alias("net_spend"))


def latest_date(df: DataFrame, col: str = "order_date"):
    """The latest non-null date of a column (a one-row aggregate)."""
    return df.agg(F.max(col)).first()[0]


def recent_order_label(customers: DataFrame, headers: DataFrame, months: int = 6) -> DataFrame:
    """will_order_again = 1 for customers with an order strictly after (latest date - months).

    The cut-off clamps a missing day to the month end (31 August -> 28/29 February).
    Orders without a date never count; customers without orders get 0.
    """
    max_date = latest_date(headers)
    ids = customers.select("customer_id")
    if max_date is None:
        return ids.withColumn("will_order_again", F.lit(0))
    cutoff = F.add_months(F.lit(max_date), -months)
    recent = (headers.where(F.col("order_date") > cutoff).groupBy("customer_id")
              .agg(F.lit(1).alias("will_order_again")))
    return (ids.join(recent, "customer_id", "left")
            .select("customer_id", F.coalesce("will_order_again", F.lit(0)).cast("int").alias("will_order_again")))


def reorder_dataset(spend_totals: DataFrame, label: DataFrame) -> DataFrame:
    """Customer spend totals with the recent-order label (customers with lines only)."""
    return spend_totals.join(label, "customer_id").select(
        "customer_id", "total_orders", "total_spent", "avg_order_value", "will_order_again")


def rejected_lines(t: OrderTables) -> DataFrame:
    """Lines outside the order history: no such order, customer, product or category.

    Lines and headers meet on order_id like in the history; known keys are joined as flags.
    """
    def known(table: DataFrame, key: str) -> DataFrame:
        return table.select(key).where(F.col(key).isNotNull()).distinct().withColumn(f"_{key}", F.lit(True))

    headers = (unique_headers(t, ("order_id", "customer_id")).join(known(t.customers, "customer_id"), "customer_id", "left")
               .withColumn("_order_id", F.lit(True)))
    products = (t.products.select("product_id", "category_id").join(known(t.categories, "category_id"), "category_id", "left")
                .select("product_id", "_category_id", F.lit(True).alias("_product_id")))
    reason = F.coalesce(*(F.when(F.col(f"_{c}_id").isNull(), F.lit(f"missing_{c}")) for c in ("order", "customer", "product", "category")))
    return (unique_details(t).join(headers, "order_id", "left").join(products, "product_id", "left")
            .withColumn("reason", reason).where("reason is not null")
            .select("order_id", "line_no", "product_id", "customer_id", "reason", net_amount().alias("total_amount")))


def customer_category_summary(hist: DataFrame) -> DataFrame:
    """Per (customer, category): distinct orders, net spend, last order date, names."""
    return hist.groupBy("customer_id", "category_id").agg(
        F.max("company_name").alias("company_name"),
        F.max("category_name").alias("category_name"),
        F.countDistinct("order_id").alias("order_count"),
        F.sum("net").alias("total_amount"),
        F.max("order_date").alias("last_order_date"),
    ).select("customer_id", "company_name", "category_id", "category_name", "order_count",
             "total_amount", "last_order_date")


def category_metrics(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: distinct customers and orders, net revenue, mean net per line.

    `lines` are order lines joined to their order and product (customers not joined).
    """
    agg = lines.groupBy("category_id").agg(
        F.countDistinct("customer_id").alias("unique_customers"),
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("net").alias("total_revenue"),
        F.avg("net").alias("avg_order_value"))
    cats = F.broadcast(categories.select("category_id", "category_name"))
    return agg.join(cats, "category_id").select(
        "category_id", "category_name", "unique_customers", "total_orders", "total_revenue", "avg_order_value")


def customer_discount_profile(risk: DataFrame) -> DataFrame:
    """Per customer over risk lines: net mean/deviation/sum, discount and quantity profile."""
    d = F.col("discount").cast("double")
    return risk.groupBy("customer_id").agg(
        F.avg("net").alias("avg_order_amount"),
        F.stddev_samp("net").alias("std_order_amount"),
        F.sum("net").alias("total_spent"),
        F.avg(d).alias("avg_discount"),
        F.max(d).alias("max_discount"),
        F.avg("quantity").alias("avg_quantity"),
        F.sum("quantity").cast("bigint").alias("total_quantity"))


def lines_with_profile(risk: DataFrame, profile: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every risk line with its amounts and its customer's discount profile: 12 features, and the columns `keep`."""
    lines = risk.select(
        "order_id", "line_no", "customer_id",
        F.col("unit_price").cast("double").alias("unit_price"), "quantity",
        F.col("discount").cast("double").alias("discount"),
        F.col("net").alias("total_amount"), "discount_amount", *keep)
    return lines.join(profile, "customer_id", "left").select(
        "order_id", "line_no", "customer_id", "unit_price", "quantity", "discount", "total_amount",
        "discount_amount", "avg_order_amount", "std_order_amount", "total_spent", "avg_discount",
        "max_discount", "avg_quantity", "total_quantity", *keep)


def customer_features(hist: DataFrame) -> DataFrame:
    """Per customer over history lines: counts, net spend statistics, dates, gaps, diversity."""
    agg = hist.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("net").alias("total_spent"),
        F.avg("net").alias("avg_order_value"),
        F.stddev_samp("net").alias("std_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("category_id").alias("unique_categories"))
    life = F.datediff("last_order_date", "first_order_date")
    return agg.select(
        "customer_id", "total_orders", "total_spent", "avg_order_value", "std_order_value",
        "first_order_date", "last_order_date", "unique_categories",
        life.alias("customer_lifetime"),
        (life / F.col("total_orders")).alias("avg_days_between_orders"),
        (F.col("unique_categories") / F.col("total_orders")).alias("category_diversity"))


def customer_category_features(hist: DataFrame) -> DataFrame:
    """Per (customer, category): lines, net sum and mean, first/last date, lifetime, frequency."""
    agg = hist.groupBy("customer_id", "category_id").agg(
        F.count(F.lit(1)).alias("category_orders"),
        F.sum("net").alias("category_spent"),
        F.avg("net").alias("avg_category_order"),
        F.min("order_date").alias("first_category_order"),
        F.max("order_date").alias("last_category_order"))
    life = F.datediff("last_category_order", "first_category_order")
    return agg.select(
        "customer_id", "category_id", "category_orders", "category_spent", "avg_category_order",
        "first_category_order", "last_category_order", life.alias("category_lifetime"),
        (life / F.col("category_orders")).alias("category_order_frequency"))


def rfm_metrics(hist: DataFrame) -> DataFrame:
    """Recency, frequency, monetary value and purchase rate as of the latest history date."""
    as_of = latest_date(hist)
    agg = hist.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.min("order_date").alias("_first"),
        F.count(F.lit(1)).alias("frequency"), F.sum("net").alias("monetary"))
    since_first = F.datediff(F.lit(as_of), "_first")
    return agg.select(
        "customer_id",
        F.datediff(F.lit(as_of), "_last").alias("recency"),
        "frequency", "monetary",
        (F.col("monetary") / F.col("frequency")).alias("avg_order_value"),
        F.when(since_first != 0, F.col("frequency") / since_first).alias("purchase_rate"))


def purchase_tenure(hist: DataFrame) -> DataFrame:
    """Days since first and last purchase and purchases per day, as of the latest date."""
    as_of = latest_date(hist)
    agg = hist.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.min("order_date").alias("_first"),
        F.count(F.lit(1)).alias("_n"))
    first = F.datediff(F.lit(as_of), "_first")
    return agg.select(
        "customer_id", first.alias("days_since_first"),
        F.datediff(F.lit(as_of), "_last").alias("days_since_last"),
        F.when(first != 0, F.col("_n") / first).alias("purchases_per_day"))


def customer_category_pairs(hist: DataFrame) -> DataFrame:
    """Distinct purchased (customer, category) pairs."""
    return hist.select("customer_id", "category_id").distinct()


def category_share(hist: DataFrame) -> DataFrame:
    """A category's share of its customer's net spend and lines.

    The customer totals are a window over the pair table, whose groups hold at most one
    row per category.
    """
    pairs = hist.groupBy("customer_id", "category_id").agg(
        F.sum("net").alias("_spend"), F.count(F.lit(1)).alias("_lines"))
    w = Window.partitionBy("customer_id")
    tot_spend = F.sum("_spend").over(w)
    tot_lines = F.sum("_lines").over(w)
    return pairs.select(
        "customer_id", "category_id",
        F.when(tot_spend != 0, F.col("_spend") / tot_spend).alias("spend_share"),
        (F.col("_lines") / tot_lines).alias("purchase_share"))


def min_purchase_filter(hist: DataFrame, min_orders: int = 3) -> DataFrame:
    """Customers whose history spans at least `min_orders` distinct orders."""
    return (hist.groupBy("customer_id").agg(F.countDistinct("order_id").alias("distinct_orders"))
            .where(F.col("distinct_orders") >= min_orders))


def customer_category_ranking(summary: DataFrame) -> DataFrame:
    """Each customer's categories ranked by net spend (ties: name, then id).

    A customer has at most one row per category, so each window group is small.
    """
    w = Window.partitionBy("customer_id").orderBy(
        F.col("total_amount").desc(), F.col("category_name"), F.col("category_id"))
    return summary.select("customer_id", "category_id", "category_name", "total_amount",
                          F.row_number().over(w).alias("position"))


def top_spenders(spend_totals: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the largest gross spend (ties by customer_id).

    `orderBy(...).limit(k)` plans as a per-partition top-k followed by a merge of k rows
    per partition; the rank is then numbered over those k rows only.
    """
    top = spend_totals.orderBy(F.col("total_spent").desc(), F.col("customer_id")).limit(k)
    w = Window.orderBy(F.col("total_spent").desc(), F.col("customer_id"))
    return top.select(F.row_number().over(w).alias("spend_rank"), "customer_id", "total_spent")


def line_amounts(details: DataFrame) -> DataFrame:
    """Net and discount amounts of every distinct order line (orphans included)."""
    return details.select("order_id", "line_no", F.col("net").alias("total_amount"), "discount_amount")


def order_date_parts(headers: DataFrame) -> DataFrame:
    """Year, month, day, weekday (Monday = 0) and quarter of each order's date."""
    parts = date_part_columns("order_date", "order")
    return headers.select("order_id", *[c.alias(n) for n, c in parts.items()])


def cyclic_month(headers: DataFrame) -> DataFrame:
    """The order month as a point on the unit circle (December next to January)."""
    s, c = month_on_circle("order_date")
    return headers.select("order_id", s.alias("month_sin"), c.alias("month_cos"))


def line_quantiles(risk: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Exact quartiles (linear interpolation) of line discount and net amount: six rows."""
    long = risk.select(F.explode(F.array(
        F.struct(F.lit("discount").alias("column_name"), F.col("discount").cast("double").alias("value")),
        F.struct(F.lit("total_amount").alias("column_name"), F.col("net").alias("value")))).alias("kv")
    ).select("kv.column_name", "kv.value")
    names = [f"q{i}" for i in range(len(probs))]
    q = exact_quantiles(long, ["column_name"], "value", probs, names)
    stacked = F.explode(F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col(n).alias("value"))
                                  for p, n in zip(probs, names)]))
    return q.select("column_name", stacked.alias("pv")).select("column_name", "pv.p", "pv.value")


def approx_line_quantiles(risk: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles from a fixed-size sketch (rank error about n / accuracy)."""
    ps = [float(p) for p in probs]
    q = risk.agg(
        F.percentile_approx(F.col("discount").cast("double"), ps, accuracy).alias("discount"),
        F.percentile_approx(F.col("net"), ps, accuracy).alias("total_amount"))
    rows = []
    for name in ("discount", "total_amount"):
        for i, p in enumerate(ps):
            rows.append(F.struct(F.lit(name).alias("column_name"), F.lit(p).alias("p"),
                                 F.col(name)[i].alias("value")))
    return q.select(F.explode(F.array(*rows)).alias("r")).select("r.column_name", "r.p", "r.value")


def return_risk_labels(risk: DataFrame, hi_q: float = 0.75, lo_q: float = 0.25, keep: Sequence[str] = ()) -> DataFrame:
    """return_risk = 1 when discount > its `hi_q` quantile and net < its `lo_q` quantile; `keep` names further columns to pass on."""
    q = {r["column_name"] + str(r["p"]): r["value"] for r in
         line_quantiles(risk, sorted({hi_q, lo_q})).collect()}
    q_d, q_a = q[f"discount{float(hi_q)}"], q[f"total_amount{float(lo_q)}"]
    d = F.col("discount").cast("double")
    label = ((d > F.lit(q_d)) & (F.col("net") < F.lit(q_a))) if q_d is not None else F.lit(False)
    return risk.select("order_id", "line_no", d.alias("discount"), F.col("net").alias("total_amount"),
                       label.cast("int").alias("return_risk"), *keep)


def category_ids(categories: DataFrame) -> list[int]:
    """The category ids (the table has a fixed handful of rows)."""
    return sorted(r[0] for r in categories.select("category_id").collect())


def category_targets(pairs: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Each pair against every category id: target = 1 for its own category."""
    tgt = F.explode(F.array(*[F.lit(int(i)) for i in ids])).alias("target_category_id")
    return pairs.select("customer_id", "category_id", tgt).withColumn(
        "target", (F.col("category_id") == F.col("target_category_id")).cast("int"))


def category_onehot(pairs: DataFrame, ids: Sequence[int]) -> DataFrame:
    """One 0/1 column per category id."""
    return pairs.select("customer_id", "category_id", *[
        (F.col("category_id") == F.lit(int(i))).cast("int").alias(f"category_{i}") for i in ids])
