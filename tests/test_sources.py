"""Round trips of the file sinks and sources, and parameterised SQL."""

import os

from orderlens.sources.files import (read_csv, read_report, register_order_views, run_sql, run_sql_file, write_csv,
                                     write_report)
from tests.conftest import sf_dir

# made-up rows for the test, with separators, quotes, line breaks, blanks and nulls
ROWS = [(1, 'A, "quoted" name', "İstanbul\nsecond line", 1.5), (2, None, "  padded  ", None), (3, "", "çğüş", -0.0)]
SCHEMA = "id int, name string, city string, amount double"


def test_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch_dir, "csv_rt")
    write_csv(df, path)
    back = read_csv(spark, path, SCHEMA)
    got = sorted(back.collect(), key=lambda r: r["id"])
    assert [r["id"] for r in got] == [1, 2, 3]
    assert got[0]["name"] == 'A, "quoted" name' and got[0]["city"] == "İstanbul\nsecond line"
    assert got[1]["name"] is None and got[1]["amount"] is None and got[1]["city"] == "  padded  "


def test_report_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("m1", "accuracy", 0.86), ("m2", "accuracy", 0.88)],
                               "model string, metric string, value double")
    path = os.path.join(scratch_dir, "report_rt")
    write_report(df, path, ["model"])
    back = read_report(spark, path, "metric string, value double, model string")
    assert sorted(map(tuple, back.select("model", "metric", "value").collect())) == sorted(map(tuple, df.collect()))


def test_sql_with_params_and_file(spark, scratch_dir):
    register_order_views(spark, sf_dir("sf0.001"))
    text = "SELECT count(*) AS n FROM order_headers WHERE order_date >= :since"
    a = run_sql(spark, text, {"since": "2024-01-01"}).first()["n"]
    path = os.path.join(scratch_dir, "q.sql")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    b = run_sql_file(spark, path, {"since": "2024-01-01"}).first()["n"]
    c = spark.read.parquet(f"{sf_dir('sf0.001')}/order_headers.parquet").where("order_date >= '2024-01-01'").count()
    assert a == b == c
