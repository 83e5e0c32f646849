"""Checks of stored schemas."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from mailsift.sources.tables import INDEX_TABLES, MAIL_TABLES, SchemaMismatch, scan_mail_tables
from tests.fixture import fixture_tables


def _stored(spark):
    folder, tables = tempfile.mkdtemp(prefix="mail tables-"), fixture_tables(spark)
    for name in INDEX_TABLES:
        frame = getattr(tables, name)
        frame = spark.createDataFrame([], MAIL_TABLES[name]) if frame is None else frame
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder, tables


def test_every_file_of_a_table_is_checked(spark):
    folder, tables = _stored(spark)
    more = tables.addresses.limit(1)
    more.withColumn("note", F.lit(1)).withColumn("address_id", F.col("address_id").cast("int")) \
        .write.mode("append").parquet(f"{folder}/addresses.parquet")
    assert scan_mail_tables(spark, folder, report=True).messages.count() == 14

    more.drop("address").write.mode("append").parquet(f"{folder}/addresses.parquet")
    with pytest.raises(SchemaMismatch, match="'addresses': column 'address' is missing"):
        scan_mail_tables(spark, folder)


def test_a_mistyped_column_in_one_file_is_named(spark):
    folder, tables = _stored(spark)
    tables.messages.limit(1).withColumn("sender_id", F.lit("x")).write.mode("append").parquet(f"{folder}/messages.parquet")
    with pytest.raises(SchemaMismatch, match="'messages': column 'sender_id' is stored as string"):
        scan_mail_tables(spark, folder)
