"""Table specs and order lifecycle statuses for the shop database."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.specs import BIGINT, STRING, TIMESTAMP, TableSpec

TOPIC_PREFIX = "shop.public."


def _make_table_spec(name: str, /, **columns) -> TableSpec:
    return TableSpec(name, TOPIC_PREFIX + name, columns)


CUSTOMERS = _make_table_spec(
    "customers", id=BIGINT, name=STRING, email=STRING, city=STRING, created_at=TIMESTAMP
)
PRODUCTS = _make_table_spec(
    "products",
    id=BIGINT,
    sku=STRING,
    name=STRING,
    category=STRING,
    price_cents=BIGINT,
    created_at=TIMESTAMP,
)
ORDERS = _make_table_spec(
    "orders",
    id=BIGINT,
    customer_id=BIGINT,
    status=STRING,
    total_cents=BIGINT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
ORDER_ITEMS = _make_table_spec(
    "order_items",
    id=BIGINT,
    order_id=BIGINT,
    product_id=BIGINT,
    quantity=BIGINT,
    price_cents=BIGINT,
)
CAPTURED_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

# Order columns used by reports and downstream systems, which ignore changes to `updated_at` alone.
ORDER_FACT_COLUMNS = ("customer_id", "status", "total_cents", "created_at")

# Published by the source but not captured by default, so its messages become dead letters.
REFUNDS = _make_table_spec(
    "refunds",
    id=BIGINT,
    order_id=BIGINT,
    amount_cents=BIGINT,
    reason=STRING,
    created_at=TIMESTAMP,
)

# Source column order for results that combine several tables.
_COLUMN_ORDER = (
    "id name email city sku category customer_id status total_cents "
    "order_id product_id quantity price_cents created_at updated_at"
).split()

# Order statuses, in lifecycle sequence.
PENDING = "pending"
PROCESSING = "processing"
SHIPPED = "shipped"
DELIVERED = "delivered"
STATUS_FLOW = (PENDING, PROCESSING, SHIPPED, DELIVERED)


def status_to_stage(status: Column) -> Column:
    """Return the 1-based position of `status` in `STATUS_FLOW`, or null for an unknown status."""
    return F.nullif(F.array_position(F.lit(list(STATUS_FLOW)), status), F.lit(0)).cast(
        "int"
    )


def reorder_columns(df: DataFrame, label_column: str) -> DataFrame:
    """Order the columns of a multi-table union: `label_column`, source columns, then the rest."""
    leading_columns = [
        label_column,
        *(name for name in _COLUMN_ORDER if name in df.columns),
    ]
    return df.select(
        *leading_columns, *(name for name in df.columns if name not in leading_columns)
    )
