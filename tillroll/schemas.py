"""The shop's data model: three base tables and their raw feeds.

Each base table has a declared schema, a key, NOT NULL columns, CHECK rules,
text length limits and defaults.  The stored parquet tables are named
``shoppers``, ``merchandise`` and ``purchases``; reports call them
``customers``, ``products`` and ``orders``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str                       # name used in reports
    stored: str                     # name of the stored table
    schema: T.StructType
    key: str
    not_null: tuple[str, ...]       # besides the key
    lengths: dict[str, int] = field(default_factory=dict)
    feed: str | None = None         # raw batch table that feeds it
    defaults: dict[str, str] = field(default_factory=dict)   # for a column absent from a file

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def data_columns(self) -> list[str]:
        """Columns carried by a CSV file or feed: all but the audit times."""
        return [c for c in self.columns if c not in ("created_at", "updated_at")]

    @property
    def required(self) -> tuple[str, ...]:
        return (self.key,) + self.not_null


_TS = T.TimestampNTZType()
TimestampNTZ = _TS

CUSTOMERS = TableSpec(
    name="customers",
    stored="shoppers",
    schema=T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("pincode", T.StringType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("created_at", _TS),
        T.StructField("updated_at", _TS),
    ]),
    key="customer_id",
    not_null=("first_name", "last_name", "email"),
    # VARCHAR limits of the customer table
    lengths={"first_name": 100, "last_name": 100, "email": 255, "phone": 20,
             "city": 100, "state": 100, "pincode": 10, "gender": 20},
    feed="shopper_feed",
)

PRODUCTS = TableSpec(
    name="products",
    stored="merchandise",
    schema=T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("cost", T.DecimalType(10, 2)),
        T.StructField("stock_quantity", T.IntegerType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("created_at", _TS),
        T.StructField("updated_at", _TS),
    ]),
    key="product_id",
    not_null=("product_name", "category", "price"),
    # VARCHAR limits of the product table
    lengths={"product_name": 255, "category": 100, "subcategory": 100,
             "brand": 100, "supplier": 255},
    feed="merchandise_feed",
    defaults={"stock_quantity": "0"},
)

ORDERS = TableSpec(
    name="orders",
    stored="purchases",
    schema=T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_date", _TS),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("payment_method", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("created_at", _TS),
        T.StructField("updated_at", _TS),
    ]),
    key="order_id",
    not_null=("customer_id", "product_id", "order_date", "quantity",
              "unit_price", "total_amount"),
    # VARCHAR limits of the order table
    lengths={"payment_method": 50, "order_status": 50},
    feed="purchase_feed",
    defaults={"order_status": "Processing"},
)

BASE_TABLES = (CUSTOMERS, PRODUCTS, ORDERS)


def feed_schema(spec: TableSpec, columns: list[str] | tuple[str, ...] | None = None,
                received_at: bool = False) -> T.StructType:
    """Raw feed layout: batch and line number, then every data column as text."""
    fields = [T.StructField("batch_id", T.IntegerType()), T.StructField("line_no", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in (columns or spec.data_columns)]
    if received_at:
        fields.append(T.StructField("received_at", TimestampNTZ))
    return T.StructType(fields)

# Column order of an order CSV file or feed line: order_date follows total_amount.
ORDER_FILE_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "unit_price",
                      "total_amount", "order_date", "payment_method", "order_status")

FEED_SCHEMAS = {
    CUSTOMERS.feed: feed_schema(CUSTOMERS),
    PRODUCTS.feed: feed_schema(PRODUCTS),
    ORDERS.feed: feed_schema(ORDERS, ORDER_FILE_COLUMNS, received_at=True),
}

# Columns declared NOT NULL (keys included), as a profile reports them.
NOT_NULL_COLUMNS = {spec.name: set(spec.required) for spec in BASE_TABLES}

SUMMARY_TABLES = ("customer_summary", "product_summary", "daily_sales_summary",
                  "monthly_sales_summary")

# The status an order has once it reached the customer.
DELIVERED = "Delivered"
