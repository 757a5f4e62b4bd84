"""Validation of JSON scoring requests into typed fields, as column expressions.

Bodies are parsed once into Spark's VARIANT type, which keeps each JSON value's own
type (integer, decimal, double, string, null), so "42", 42, 42.0 and 42.5 can be told
apart without any Python.  A request is valid when every required field of its
endpoint is present and coercible; the first problem found becomes its error text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CREDIT_FIELDS = ("age", "income", "credit_score", "has_default")
HIRING_FIELDS = ("school", "year")
_INT_TEXT = r"^[+-]?[0-9]+$"
_NUM_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _kind(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _get(v: Column, field: str, t: str) -> Column:
    return F.try_variant_get(v, f"$.{field}", t)


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def strict_int(v: Column, field: str) -> Column:
    """Integers, numbers with a zero fraction, and strings holding an integer; else null."""
    kind = _kind(v, field)
    num = _get(v, field, "decimal(38,10)")
    dbl = _get(v, field, "double")
    from_number = F.when(kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                         F.when(num == F.floor(num), num.try_cast("int")))
    from_double = F.when(kind.isin("DOUBLE", "FLOAT"), F.when(dbl == F.floor(dbl), dbl.try_cast("int")))
    text = _get(v, field, "string")
    from_text = F.when((kind == "STRING") & text.rlike(_INT_TEXT), text.try_cast("int"))
    return F.coalesce(from_number, from_double, from_text)


def truncated_int(v: Column, field: str) -> Column:
    """Numbers truncated toward zero, and strings holding an integer; else null."""
    kind = _kind(v, field)
    num = _get(v, field, "decimal(38,10)")
    dbl = _get(v, field, "double")
    from_number = F.when(kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                         num.try_cast("int"))
    from_double = F.when(kind.isin("DOUBLE", "FLOAT"), dbl.try_cast("int"))
    text = _get(v, field, "string")
    from_text = F.when((kind == "STRING") & text.rlike(_INT_TEXT), text.try_cast("int"))
    return F.coalesce(from_number, from_double, from_text)


def number(v: Column, field: str) -> Column:
    """Any JSON number, or a string holding a number; else null."""
    kind = _kind(v, field)
    text = _get(v, field, "string")
    return F.coalesce(F.when(_is_number(kind), _get(v, field, "double")),
                      F.when((kind == "STRING") & text.rlike(_NUM_TEXT), text.try_cast("double")))


def _problem(v: Column, field: str, value: Column) -> Column:
    kind = _kind(v, field)
    return (F.when(kind.isNull() | (kind == "VOID"), F.lit(f"missing {field}"))
            .when(value.isNull(), F.lit(f"invalid {field}")))


def validate_requests(requests: DataFrame, *more: str) -> DataFrame:
    """request_id, endpoint, valid, error and the typed fields of each endpoint.

    Fields of the other endpoint, and all fields of an invalid request, are null.  `more`
    names further columns to carry along.
    """
    v = F.try_parse_json(F.col("body"))
    df = requests.select("request_id", "endpoint", *more, v.alias("_v"))
    v = F.col("_v")
    credit = {"age": strict_int(v, "age"), "income": number(v, "income"),
              "credit_score": strict_int(v, "credit_score"), "has_default": strict_int(v, "has_default")}
    hiring = {"school": truncated_int(v, "school"), "year": truncated_int(v, "year")}
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    is_credit, is_hiring = F.col("endpoint") == "credit", F.col("endpoint") == "hiring"
    credit_err = F.coalesce(*[_problem(v, f, c) for f, c in credit.items()])
    hiring_err = F.coalesce(*[_problem(v, f, c) for f, c in hiring.items()])
    error = (F.when(F.col("_v").isNull(), F.lit("body is not valid JSON"))
             .when(~is_obj, F.lit("body is not a JSON object"))
             .when(is_credit, credit_err)
             .when(is_hiring, hiring_err)
             .otherwise(F.lit("unknown endpoint")))
    df = df.withColumn("error", error).withColumn("valid", F.col("error").isNull())
    ok_c, ok_h = F.col("valid") & is_credit, F.col("valid") & is_hiring
    return df.select(
        "request_id", "endpoint", "valid", "error",
        F.when(ok_c, credit["age"]).alias("age"), F.when(ok_c, credit["income"]).alias("income"),
        F.when(ok_c, credit["credit_score"]).alias("credit_score"),
        F.when(ok_c, credit["has_default"]).alias("has_default"),
        F.when(ok_h, hiring["school"]).alias("school"), F.when(ok_h, hiring["year"]).alias("year"), *more)
