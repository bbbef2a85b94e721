"""Column names and schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# The fifteen fields of a store-operations row, in source order.
SOURCE_COLUMNS = (
    "date",
    "store_id",
    "product_id",
    "category",
    "region",
    "inventory_level",
    "units_sold",
    "units_ordered",
    "demand_forecast",
    "price",
    "discount",
    "weather_condition",
    "holiday_promotion",
    "competitor_pricing",
    "seasonality",
)
FEED_COLUMNS = SOURCE_COLUMNS

# The business key: one row per date, store and product.
KEY_COLUMNS = ("date", "store_id", "product_id")

# Columns that hold numbers in the source (and number-like text in the feed).
NUMERIC_COLUMNS = (
    "inventory_level",
    "units_sold",
    "units_ordered",
    "demand_forecast",
    "price",
    "discount",
    "holiday_promotion",
    "competitor_pricing",
)

# Lineage columns the landing zone adds to every feed line.
LANDING_COLUMNS = ("feed_file", "line_no", "received_at")

# Arrival order of feed lines; it defines source_row_id.
ARRIVAL_ORDER = ("received_at", "feed_file", "line_no")

SOURCE_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("inventory_level", T.LongType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("units_ordered", T.LongType()),
        T.StructField("demand_forecast", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("weather_condition", T.StringType()),
        T.StructField("holiday_promotion", T.LongType()),
        T.StructField("competitor_pricing", T.DoubleType()),
        T.StructField("seasonality", T.StringType()),
    ]
)

FEED_LANDING_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
)

# The staged feed (customer_feed_raw): arrival position, lineage, fields as text.
STAGED_FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_row_id", T.LongType()),
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
)

FEED_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("sender_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

RULE_BOOK_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("flag_name", T.StringType()),
        T.StructField("rule_kind", T.StringType()),
        T.StructField("target_columns", T.ArrayType(T.StringType())),
        T.StructField("reference_table", T.StringType()),
        T.StructField("reference_column", T.StringType()),
        T.StructField("comparison", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("outcome_status", T.StringType()),
        T.StructField("reason_label", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

# Periods in which a store lists a product; an open one has no end.
PRODUCT_LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("listed_from", T.DateType()),
        T.StructField("listed_to", T.DateType()),
    ]
)

# Blocks of lines that senders say they sent, each with the sum of its lines' checksums.
FEED_CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("first_line", T.LongType()),
        T.StructField("last_line", T.LongType()),
        T.StructField("checksum", T.LongType()),
    ]
)

# The modelled fact: snake_case names, a real date and int counts.
DAILY_OPERATIONS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("inventory_level", T.IntegerType()),
        T.StructField("units_sold", T.IntegerType()),
        T.StructField("units_ordered", T.IntegerType()),
        T.StructField("demand_forecast", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("weather_condition", T.StringType()),
        T.StructField("holiday_promotion", T.IntegerType()),
        T.StructField("competitor_pricing", T.DoubleType()),
        T.StructField("seasonality", T.StringType()),
    ]
)

STORES_SCHEMA = T.StructType([T.StructField("store_id", T.StringType())])
PRODUCTS_SCHEMA = T.StructType([T.StructField("product_id", T.StringType())])

FLAG_COLUMNS = (
    "missing_product_flag",
    "unknown_store_flag",
    "unmapped_product_flag",
    "negative_inventory_flag",
    "duplicate_key_flag",
)

# Stored classification: row id, the feed as staged, flags, key count, status.
CLASSIFIED_SCHEMA = T.StructType(
    [T.StructField("source_row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
    + [
        T.StructField("missing_product_flag", T.IntegerType()),
        T.StructField("unknown_store_flag", T.IntegerType()),
        T.StructField("unmapped_product_flag", T.IntegerType()),
        T.StructField("negative_inventory_flag", T.IntegerType()),
        T.StructField("key_occurrence_count", T.LongType()),
        T.StructField("duplicate_key_flag", T.IntegerType()),
        T.StructField("validation_status", T.StringType()),
    ]
)
