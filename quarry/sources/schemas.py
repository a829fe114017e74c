"""Declared schemas and column lists for the inputs the jobs read."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Zone lookup as read from its headed CSV file; every column nullable.
ZONE_SCHEMA = StructType(
    [
        StructField("LocationID", IntegerType(), True),
        StructField("Borough", StringType(), True),
        StructField("Zone", StringType(), True),
        StructField("service_zone", StringType(), True),
    ]
)

# Trip feed record, as stored in Parquet.
TRIP_SCHEMA = StructType(
    [
        StructField("trip_id", LongType(), True),
        StructField("VendorID", IntegerType(), True),
        StructField("tpep_pickup_datetime", TimestampNTZType(), True),
        StructField("tpep_dropoff_datetime", TimestampNTZType(), True),
        StructField("passenger_count", DoubleType(), True),
        StructField("trip_distance", DoubleType(), True),
        StructField("RatecodeID", DoubleType(), True),
        StructField("store_and_fwd_flag", StringType(), True),
        StructField("PULocationID", IntegerType(), True),
        StructField("DOLocationID", IntegerType(), True),
        StructField("payment_type", LongType(), True),
        StructField("fare_amount", DoubleType(), True),
        StructField("extra", DoubleType(), True),
        StructField("mta_tax", DoubleType(), True),
        StructField("tip_amount", DoubleType(), True),
        StructField("tolls_amount", DoubleType(), True),
        StructField("improvement_surcharge", DoubleType(), True),
        StructField("total_amount", DoubleType(), True),
        StructField("congestion_surcharge", DoubleType(), True),
        StructField("Airport_fee", DoubleType(), True),
    ]
)

# Gradient delivery from one worker for one training step.
GRADIENT_SCHEMA = StructType(
    [
        StructField("shard_id", LongType(), True),
        StructField("step", IntegerType(), True),
        StructField("worker_id", IntegerType(), True),
        StructField("grad", ArrayType(DoubleType(), True), True),
    ]
)

# Census record columns in file order, record id first.
CENSUS_COLUMNS = (
    "record_id",
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education_num",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "native_country",
    "income",
)

# Census feature roles.
CENSUS_CATEGORICAL = (
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "native_country",
)
CENSUS_NUMERIC = (
    "age",
    "fnlwgt",
    "education_num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
)
CENSUS_TARGET = "income"
CENSUS_POSITIVE = ">50K"

# User events, of any type, with free properties as JSON text.
EVENT_SCHEMA = (
    StructType().add("event_id", "long").add("ts", "timestamp_ntz").add("user_id", "long")
    .add("event_type", "string").add("value", "double").add("props", "string")
)
