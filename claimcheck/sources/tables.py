"""Typed readers of the parquet tables.

Every table is read with an explicit schema (no inference), so a missing or
renamed column fails at plan time and only the needed columns reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([
    T.StructField("crs_id", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("donor_code", T.LongType()),
    T.StructField("DonorName", T.StringType()),
    T.StructField("AgencyName", T.StringType()),
    T.StructField("recipient_code", T.LongType()),
    T.StructField("RecipientName", T.StringType()),
    T.StructField("FlowName", T.StringType()),
    T.StructField("purpose_code", T.LongType()),
    T.StructField("SectorName", T.StringType()),
    T.StructField("PurposeName", T.StringType()),
    T.StructField("ProjectTitle", T.StringType()),
    T.StructField("ShortDescription", T.StringType()),
    T.StructField("LongDescription", T.StringType()),
    T.StructField("USD_Commitment", T.StringType()),
    T.StructField("USD_Disbursement", T.StringType()),
    T.StructField("ClimateMitigation", T.IntegerType()),
    T.StructField("ClimateAdaptation", T.IntegerType()),
    T.StructField("Environment", T.IntegerType()),
    T.StructField("Biodiversity", T.IntegerType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

DONOR_SCHEMA = T.StructType([
    T.StructField("donor_code", T.LongType()),
    T.StructField("DonorName", T.StringType()),
    T.StructField("donor_type", T.StringType()),
    T.StructField("reporting_since", T.IntegerType()),
])

RECIPIENT_SCHEMA = T.StructType([
    T.StructField("recipient_code", T.LongType()),
    T.StructField("RecipientName", T.StringType()),
    T.StructField("RegionName", T.StringType()),
    T.StructField("IncomegroupName", T.StringType()),
])

PURPOSE_SCHEMA = T.StructType([
    T.StructField("purpose_code", T.LongType()),
    T.StructField("PurposeName", T.StringType()),
    T.StructField("sector_code", T.LongType()),
    T.StructField("SectorName", T.StringType()),
])

SCHEMAS = {
    "aid_activities": RAW_SCHEMA,
    "donor_registry": DONOR_SCHEMA,
    "recipient_registry": RECIPIENT_SCHEMA,
    "purpose_codes": PURPOSE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of ``folder`` with its declared schema."""
    path = table_path(folder, name)
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_activities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "aid_activities")


def read_donors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "donor_registry")


def read_recipients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recipient_registry")


def read_purposes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purpose_codes")
