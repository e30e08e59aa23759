"""Declared schemas of the input tables.

The eight operational sources enforce no constraints: any value may be null, keys and rows may be
duplicated, and foreign keys may be orphaned.
"""

_BILL_SCHEMA = (
    "billing_id bigint, region string, branch_id bigint, date timestamp_ntz, "
    "customer_id bigint, employee_id bigint"
)
_CUSTOMER_SCHEMA = (
    "customer_id bigint, full_name string, birth_date string, location_id string"
)
_TEXT_FILE_SCHEMA = (
    "file_id bigint, feed string, exported_at timestamp_ntz, content string"
)

OPERATIONAL_SCHEMAS = {
    "billing": _BILL_SCHEMA,
    "billing_detail": "billing_id bigint, product_id bigint, quantity bigint",
    "prices": "product_id bigint, date timestamp_ntz, price decimal(12,2)",
    "products": "product_id string, detail string, package string",
    "regions": "region string, state string, city string, id string",
    "customer_retail": f"{_CUSTOMER_SCHEMA}, email string",
    "customer_wholesale": f"{_CUSTOMER_SCHEMA}, company string",
    "employees": (
        "employee_id bigint, full_name string, category string, employment_date string, "
        "birth_date string, education_level string, gender string"
    ),
}

DELIVERY_SCHEMAS = {
    "billing_changes": f"change_id bigint, op string, changed_at timestamp_ntz, {_BILL_SCHEMA}",
    "customer_files": _TEXT_FILE_SCHEMA,
    "delimited_files": _TEXT_FILE_SCHEMA,
    "employee_workbooks": "file_id bigint, exported_at timestamp_ntz, content binary",
}

PARTNER_SCHEMAS = {
    "promotions": (
        "outlet_id bigint, region string, detail string, month date, discount decimal(4,2)"
    ),
    "outlet_sales": (
        "outlet_id bigint, region string, month date, product_id bigint, quantity bigint, "
        "amount decimal(12,2)"
    ),
}

SCHEMAS = OPERATIONAL_SCHEMAS | DELIVERY_SCHEMAS | PARTNER_SCHEMAS


def get_column_names(table: str) -> tuple[str, ...]:
    """Return the table's column names in schema order."""
    return tuple(column.split()[0] for column in SCHEMAS[table].split(", "))


BILL_COLUMNS = get_column_names("billing")
