"""Column lists and schemas of the feeds, the keyed state and the mart."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(18, 2)

# Fields of one transaction change record as it travels in a JSON line.
TXN_WIRE_FIELDS = ["tx_id", "event_time", "merchant_id", "user_id", "amount",
                   "currency", "status", "op"]

# Fields of one merchant change record.
MERCHANT_WIRE_FIELDS = ["merchant_id", "event_time", "mcc", "country", "is_active", "op"]

# Delivery position of a change line.
DELIVERY_FIELDS = ["src_file", "batch_no", "line_no"]

TXN_STATE_COLUMNS = ["tx_id", "event_time", "merchant_id", "user_id", "amount",
                     "currency", "status", "op", "ingest_ts"]

MERCHANT_STATE_COLUMNS = ["merchant_id", "event_time", "mcc", "country",
                          "is_active", "op", "ingest_ts"]

# Columns of the stored tables: rows that came from a delivery keep its position.
STORED_TXN_COLUMNS = TXN_STATE_COLUMNS + DELIVERY_FIELDS
STORED_MERCHANT_COLUMNS = MERCHANT_STATE_COLUMNS + DELIVERY_FIELDS

MART_COLUMNS = ["dt", "merchant_id", "country", "mcc", "gross_amount", "tx_cnt",
                "last_update_ts"]

TXN_WIRE_SCHEMA = StructType([StructField(f, StringType()) for f in TXN_WIRE_FIELDS])

TXN_CHANGES_SCHEMA = StructType(
    [StructField(f, StringType()) for f in TXN_WIRE_FIELDS]
    + [StructField("src_file", StringType()), StructField("batch_no", IntegerType()),
       StructField("line_no", IntegerType())])

MERCHANT_CHANGES_SCHEMA = StructType([
    StructField("merchant_id", StringType()), StructField("event_time", StringType()),
    StructField("mcc", StringType()), StructField("country", StringType()),
    StructField("is_active", BooleanType()), StructField("op", StringType()),
    StructField("src_file", StringType()), StructField("batch_no", IntegerType()),
    StructField("line_no", IntegerType())])

TXN_STATE_SCHEMA = StructType([
    StructField("tx_id", StringType()), StructField("event_time", TimestampType()),
    StructField("merchant_id", StringType()), StructField("user_id", StringType()),
    StructField("amount", AMOUNT), StructField("currency", StringType()),
    StructField("status", StringType()), StructField("op", StringType()),
    StructField("ingest_ts", TimestampType())])

MERCHANT_STATE_SCHEMA = StructType([
    StructField("merchant_id", StringType()), StructField("event_time", TimestampType()),
    StructField("mcc", StringType()), StructField("country", StringType()),
    StructField("is_active", BooleanType()), StructField("op", StringType()),
    StructField("ingest_ts", TimestampType())])

MART_SCHEMA = StructType([
    StructField("dt", DateType()), StructField("merchant_id", StringType()),
    StructField("country", StringType()), StructField("mcc", StringType()),
    StructField("gross_amount", AMOUNT), StructField("tx_cnt", LongType()),
    StructField("last_update_ts", TimestampType())])
