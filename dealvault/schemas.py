"""Column lists and explicit schemas used at every table boundary."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The 13 business columns of a product, in table order.
BUSINESS_FIELDS = [
    T.StructField("product_base_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("product_rating", T.FloatType()),
    T.StructField("product_image", T.StringType()),
    T.StructField("shop_name", T.StringType()),
    T.StructField("shop_link", T.StringType()),
    T.StructField("revenue", MONEY),
    T.StructField("month", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("quantity", T.LongType()),
]
BUSINESS_COLUMNS = [f.name for f in BUSINESS_FIELDS]
BUSINESS_TYPES = {f.name: f.dataType for f in BUSINESS_FIELDS}

# Columns that rules compare as numbers; every other business column is text.
NUMERIC_COLUMNS = ("product_base_id", "product_rating", "revenue", "price", "quantity")

# Fields a change image must carry (present and not JSON null), in check order.
REQUIRED_FIELDS = ("product_base_id", "product_name", "category", "price", "revenue", "month")

PRODUCTS = T.StructType(
    BUSINESS_FIELDS
    + [T.StructField("created_at", T.TimestampType()), T.StructField("updated_at", T.TimestampType())]
)

CHANGE_LOG = T.StructType(
    BUSINESS_FIELDS
    + [T.StructField("operation_type", T.StringType()), T.StructField("change_timestamp", T.TimestampType())]
)

# A change topic as a consumer sees it (the columns of Spark's Kafka source).
MESSAGES = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

RULES = T.StructType(
    [
        T.StructField("deal_name", T.StringType()),
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("operator", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("logical_operator", T.StringType()),
    ]
)

LOADED_DEALS = T.StructType(
    [
        T.StructField("deal_name", T.StringType()),
        T.StructField("load_date", T.TimestampType()),
        T.StructField("record_source", T.StringType()),
    ]
)

CONSUMER_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

SPARSE_LANDING = T.StructType(
    [
        T.StructField("product_base_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("deal_name", T.StringType()),
        T.StructField("load_date", T.StringType()),
    ]
)

LINEAGE_FIELDS = [
    T.StructField("load_date", T.TimestampType()),
    T.StructField("record_source", T.StringType()),
]

HASH_COLUMNS = ["product_hash_key", "deal_hash_key", "product_deal_hash_key", "product_hash_diff"]

# The landing table: one row per (product version, deal, load).
LANDING = T.StructType(
    BUSINESS_FIELDS
    + [T.StructField("deal_name", T.StringType())]
    + LINEAGE_FIELDS
    + [T.StructField(c, T.LongType()) for c in HASH_COLUMNS]
    + [T.StructField("operation_type", T.StringType()), T.StructField("change_timestamp", T.TimestampType())]
)
LANDING_COLUMNS = [f.name for f in LANDING.fields]

# Descriptive attributes kept by the product satellite, in table order.
SAT_PRODUCT_ATTRIBUTES = [
    "product_name",
    "product_description",
    "category",
    "brand",
    "product_rating",
    "product_image",
    "shop_name",
    "shop_link",
    "price",
]
SAT_PRODUCT_COLUMNS = ["product_hash_key", "product_hash_diff"] + SAT_PRODUCT_ATTRIBUTES + [
    "load_date",
    "record_source",
]

# Record sources stamped on landing rows.
SOURCE_BACKFILL = "initial_load"
SOURCE_FEED = "cdc_kafka"
SOURCE_FEED_DELETE = "cdc_kafka_delete"
