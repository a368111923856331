"""Declared column names and types of the payment star schema.

Readers use these instead of inferring types, so a file that drifts (a missing
column, an int stored where a long belongs) is rejected before any job runs.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eleven columns of each yearly fact table, in stored order.
FACT_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("scenario_id", LongType()),
        StructField("payment_channel_id", LongType()),
        StructField("promotion_id", StringType()),
        StructField("platform_id", LongType()),
        StructField("status_id", IntegerType()),
        StructField("original_price", LongType()),
        StructField("discount_value", LongType()),
        StructField("charged_amount", LongType()),
        StructField("transaction_time", TimestampType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

SCENARIO_SCHEMA = StructType(
    [
        StructField("scenario_id", LongType()),
        StructField("transaction_type", StringType()),
        StructField("sub_category", StringType()),
        StructField("category", StringType()),
    ]
)

STATUS_SCHEMA = StructType(
    [
        StructField("status_id", IntegerType()),
        StructField("status_description", StringType()),
    ]
)

CHANNEL_SCHEMA = StructType(
    [
        StructField("payment_channel_id", LongType()),
        StructField("payment_method", StringType()),
    ]
)

PLATFORM_SCHEMA = StructType(
    [
        StructField("platform_id", LongType()),
        StructField("payment_platform", StringType()),
    ]
)

LOOKUP_SCHEMAS = {
    "dim_scenario": SCENARIO_SCHEMA,
    "dim_status": STATUS_SCHEMA,
    "dim_payment_channel": CHANNEL_SCHEMA,
    "dim_platform": PLATFORM_SCHEMA,
}

# Lookups are small by nature; a join broadcasts one only when a row count
# proves it is below this bound, otherwise Spark shuffles both sides.
LOOKUP_BROADCAST_MAX_ROWS = 1_000_000
