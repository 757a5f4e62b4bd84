"""Declared schemas of the input tables.

Reading with a declared schema keeps types stable across files and lets the Parquet
reader skip footers it would otherwise merge; a missing column fails loudly.
"""

from pyspark.sql import types as T

TABLE_SCHEMAS: dict[str, str] = {
    "categories": "category_id int, category_name string, description string",
    "products": (
        "product_id bigint, product_name string, supplier_id int, category_id int, "
        "quantity_per_unit string, unit_price decimal(10,2), units_in_stock int, discontinued int"
    ),
    "customers": (
        "customer_id string, company_name string, contact_name string, contact_title string, "
        "city string, region string, country string, phone string, created_at timestamp"
    ),
    "order_headers": (
        "order_id bigint, customer_id string, employee_id int, order_date date, required_date date, "
        "shipped_date date, ship_via int, freight decimal(10,2), ship_city string, ship_region string, "
        "ship_country string, loaded_at timestamp"
    ),
    "order_details": (
        "order_id bigint, line_no int, product_id bigint, unit_price decimal(10,2), quantity int, "
        "discount float, loaded_at timestamp"
    ),
    "credit_applications": (
        "application_id bigint, submitted_at timestamp, age int, income double, debt double, "
        "credit_score int, has_default int"
    ),
    "candidates": (
        "candidate_id bigint, applied_at timestamp, school int, years_experience int, mid_score int, "
        "final_score int, hired int"
    ),
    "house_sales": (
        "sale_id bigint, sold_at timestamp, area int, rooms int, building_age int, "
        "location_score double, price double"
    ),
    "messages": "message_id bigint, received_at timestamp, lang string, text string, label int",
    "score_requests": (
        "request_id bigint, sent_at timestamp, received_at timestamp, endpoint string, body string"
    ),
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(TABLE_SCHEMAS[name])
