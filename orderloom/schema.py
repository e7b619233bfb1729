"""Schemas of the shop's tables. All columns are nullable; monetary amounts are in rupees."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER_TYPES: dict[str, DataType] = {
    "order_id": StringType(),
    "date": DateType(),
    "customer_id": StringType(),
    "customer_segment": StringType(),
    "product_id": StringType(),
    "product_name": StringType(),
    "category": StringType(),
    "sub_category": StringType(),
    "region": StringType(),
    "city": StringType(),
    "units": LongType(),
    "unit_price": DecimalType(14, 4),
    "discount": DecimalType(7, 6),
    "shipping_cost": DecimalType(14, 4),
    "returned": StringType(),
}
ORDER_COLUMNS = tuple(ORDER_TYPES)
ORDER_SCHEMA = _build_schema(**ORDER_TYPES)

# Reports group products by name and category, so product IDs that share both are reported as one.
PRODUCT_KEYS = ("product_name", "category")

CHANGE_SCHEMA = _build_schema(
    change_id=LongType(),
    change_type=StringType(),
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    **ORDER_TYPES,
)

RETURNS_LOG_SCHEMA = _build_schema(
    entry_id=LongType(),
    order_id=StringType(),
    logged_at=TimestampNTZType(),
    reason=StringType(),
    units_returned=LongType(),
    note=StringType(),
)

CATALOG_SCHEMA = _build_schema(
    product_id=StringType(),
    product_name=StringType(),
    category=StringType(),
    sub_category=StringType(),
    list_price=DecimalType(14, 4),
)

EXPORT_LINE_SCHEMA = _build_schema(
    file_id=LongType(),
    export_date=DateType(),
    line_no=LongType(),
    line_text=StringType(),
)
