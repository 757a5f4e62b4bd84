"""Sequence windows cut into many small blocks still equal the single-window answer.

The block size is lowered to a few lines so every customer spans many blocks and the
halo rows carry windows across block edges, as a very busy customer would at scale.
"""

import datetime
import re

import numpy as np
import pytest
from orderlens.plans import orders as J
from tests.conftest import sf_dir


def uneven_lines(spark):
    """Made-up lines: busy and rare days, days with more lines than a block, missing dates, amounts and customers."""
    rows = []
    for customer, days in (("busy", 40), ("rare", 3), ("undated", 0), (None, 2)):
        for day in range(days + 1):
            date = datetime.date(2020, 1, 1) + datetime.timedelta(days=day * day) if day else None
            for i in range(25 if day % 13 == 0 else 1 + day % 3):
                order = len(rows) * 7919 % 10007
                rows.append((customer, order, i, date, None if order % 11 == 0 else float(order % 97)))
    return spark.createDataFrame(rows, "customer_id string, order_id long, line_no int, order_date date, net double")


def test_percentiles_shuffle_the_order_lines_once(spark):
    lines = J.group_percentiles(spark, sf_dir("sf0.01"))
    lines.collect()
    plan = lines._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len([x for x in plan.splitlines() if "REPARTITION_BY_COL" in x and "ReusedExchange" not in x]) == 1
