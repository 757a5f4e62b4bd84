"""Customer and category features as they stood on past dates, for all dates in one pass.

Every order line is read and shuffled once.  Per customer and category the aggregate keeps
one small state for each date, made only of the lines up to that date; a customer's totals
are then merged from the states of the few categories.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import date_part_columns


def features_as_of(lines: DataFrame, dates: Sequence[date], categories: Sequence[int]) -> DataFrame:
    """One row per date, customer with a line up to it, and category, whether bought before or not.

    `lines` are dated history lines with days_since_last_order.  The 20 features are those of
    the category feature matrix, from lines dated up to `as_of` only: a category not bought
    by then has 0 lines and spend and no averages.  `lines_before` and `lines_after` count the
    category's lines up to and after that date.
    """
    def state(day: date):
        before = F.col("order_date") <= F.lit(day)
        net, when = F.when(before, F.col("net")), F.when(before, F.col("order_date"))
        last = F.struct("order_date", "order_id", "line_no", "net", "days_since_last_order")
        n = F.count(net)
        return F.struct(
            F.lit(day).alias("as_of"), n.alias("n"), (F.count("*") - n).alias("later"), F.coalesce(F.sum(net), F.lit(0.0)).alias("spent"),
            F.avg(net).alias("mean"), (F.var_pop(net) * n).alias("squares"), F.min(when).alias("first"), F.max(when).alias("last"),
            F.max(F.when(before, last)).alias("line"))

    pairs = lines.groupBy("customer_id", "category_id").agg(F.array(*map(state, dates)).alias("states"))
    # As many states per customer and date as there are categories.
    customers = (pairs.select("customer_id", "category_id", F.explode("states").alias("s")).groupBy("customer_id", "s.as_of")
                 .agg(F.collect_list(F.struct("category_id", "s")).alias("all"), F.sum("s.n").alias("total_orders"),
                      F.sum("s.spent").alias("total_spent"), F.min("s.first").alias("first"), F.max("s.last").alias("last"),
                      F.max("s.line").alias("line"), F.count_if(F.col("s.n") > 0).alias("unique_categories"))
                 .where("total_orders > 0").withColumn("avg_order_value", F.col("total_spent") / F.col("total_orders")))
    apart = lambda s: s["s"]["squares"] + s["s"]["n"] * F.pow(s["s"]["mean"] - F.col("avg_order_value"), F.lit(2))
    squares = F.aggregate("all", F.lit(0.0), lambda total, s: total + F.coalesce(apart(s), F.lit(0.0)))
    life, own_life = F.datediff("last", "first"), F.datediff("own.last", "own.first")
    own = F.get(F.filter("all", lambda s: s["category_id"] == F.col("category_id")), F.lit(0))["s"]
    grid = customers.withColumn("category_id", F.explode(F.array(*map(F.lit, categories)))).withColumn("own", own)
    bought = F.coalesce("own.n", F.lit(0))
    return grid.select(
        "as_of", "customer_id", "category_id", bought.alias("lines_before"), F.coalesce("own.later", F.lit(0)).alias("lines_after"),
        "total_orders", "total_spent", "avg_order_value",
        F.when(F.col("total_orders") > 1, F.sqrt(squares / (F.col("total_orders") - 1))).alias("std_order_value"),
        life.alias("customer_lifetime"), (life / F.col("total_orders")).alias("avg_days_between_orders"), "unique_categories",
        (F.col("unique_categories") / F.col("total_orders")).alias("category_diversity"), bought.alias("category_orders"),
        F.coalesce("own.spent", F.lit(0.0)).alias("category_spent"), F.col("own.mean").alias("avg_category_order"),
        own_life.alias("category_lifetime"), F.try_divide(own_life, "own.n").alias("category_order_frequency"),
        F.col("line.net").alias("total_amount"), *(c.alias(n) for n, c in date_part_columns("line.order_date", "order").items()),
        "line.days_since_last_order")
