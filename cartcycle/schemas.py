"""Schemas, column orders and fixed texts shared by every job."""

from pyspark.sql import types as T

# The eight fields of an invoice event, as the topic carries them.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# The landed raw table: the event with a parsed date and its copy as event time.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("invoice_ts", T.TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Kafka's record layout; a file-backed topic stores the same columns.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Header of the transaction file, and the column names the file's rows get here.
CSV_HEADER = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]
CSV_COLUMNS = [name.lower() for name in CSV_HEADER]
CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])

# The customer mart, in output order.
MART_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("avg_purchase_interval", T.DoubleType()),
        T.StructField("std_purchase_interval", T.DoubleType()),
        T.StructField("last_purchase_interval", T.IntegerType()),
        T.StructField("avg_shopping_hour", T.DoubleType()),
        T.StructField("weekend_purchase_ratio", T.DoubleType()),
        T.StructField("distinct_item_count", T.LongType()),
    ]
)
MART_COLUMNS = [f.name for f in MART_SCHEMA.fields]
INTERVAL_COLUMNS = ["avg_purchase_interval", "std_purchase_interval", "last_purchase_interval"]

# The purchase-cycle model's inputs in their fixed order, and its target.
CYCLE_FEATURES = [
    "recency",
    "frequency",
    "avg_order_value",
    "avg_shopping_hour",
    "weekend_purchase_ratio",
    "distinct_item_count",
    "std_purchase_interval",
    "last_purchase_interval",
]
CYCLE_TARGET = "avg_purchase_interval"

# The grading classifier's inputs.
GRADE_FEATURES = [
    "recency",
    "frequency",
    "avg_order_value",
    "avg_shopping_hour",
    "weekend_purchase_ratio",
    "distinct_item_count",
]

# The three marketing statuses and their message templates; %s is the day count.
STATUS_OVERDUE = "Immediate Action Needed (Overdue)"
STATUS_SOON = "High Probability to Buy Soon"
STATUS_STABLE = "Stable"
MESSAGE_OVERDUE = "This customer is %s days overdue for expected repurchase!"
MESSAGE_SOON = "This customer is expected to repurchase within approximately %s days."
MESSAGE_STABLE = "Approximately %s days remaining until next purchase."

# The date pattern of the feed: yyyy-MM-dd H:mm.
FEED_DATE_PATTERN = "yyyy-MM-dd H:mm"
DEFAULT_TOPIC = "retail.invoice-lines"
