"""Jobs over landed CSV files: scans, typed feed sources, ingestion and quarantine.

The landing table ``landing_lines`` holds one row per physical line of each
landed file (file_name, line_no, feed, line, received_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.functions.parsing import parse_date, parse_double, parse_instant, parse_integer
from ledgernest.operators.landing import (
    data_lines,
    feed_width,
    split_fields,
    typed_feed,
    without_carriage_return,
)
from ledgernest.sources.feeds import read_feed
from ledgernest.sources.landing import LandingStore
from ledgernest.storage import fresh_dir


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, tables_dir, "landing_lines")


def csv_scan_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every landed file as the feed's fields, all text, bound by position."""
    lines = data_lines(read_landing(spark, tables_dir))
    return lines.select("file_name", "line_no", "feed", "n_fields", "fields")


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and column position: the header name and the narrowest type all values accept.

    Types are tried in order int, bigint, double, date, timestamp, string; one
    aggregation over all data lines decides every position at once.
    """
    landing = read_landing(spark, tables_dir)
    values = data_lines(landing).select("feed", F.posexplode("fields").alias("i", "v")).where(F.col("v").isNotNull())
    v = F.col("v")
    checks = values.groupBy("feed", "i").agg(
        F.bool_and(parse_integer(v, "int").isNotNull()).alias("is_int"),
        F.bool_and(parse_integer(v, "bigint").isNotNull()).alias("is_bigint"),
        F.bool_and(parse_double(v).isNotNull()).alias("is_double"),
        F.bool_and(parse_date(v).isNotNull()).alias("is_date"),
        F.bool_and(parse_instant(v).isNotNull()).alias("is_timestamp"),
    )
    first_files = landing.groupBy("feed").agg(F.min("file_name").alias("file_name"))
    headers = landing.where(F.col("line_no") == 1).join(first_files, ["feed", "file_name"], "left_semi")
    header_line = F.regexp_replace(without_carriage_return(F.col("line")), "\\A\ufeff", "")
    names = headers.select(
        "feed", F.posexplode(split_fields(header_line, feed_width(F.col("feed")))).alias("i", "column_name")
    )
    kind = (
        F.when(F.col("is_int"), "int").when(F.col("is_bigint"), "bigint").when(F.col("is_double"), "double")
        .when(F.col("is_date"), "date").when(F.col("is_timestamp"), "timestamp").otherwise("string")
    )
    return names.join(checks, ["feed", "i"], "left").select(
        "feed", (F.col("i") + 1).cast("int").alias("position"), "column_name", kind.alias("inferred_type")
    )


def accounts_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed account lines with the account feed's declared typed schema."""
    return typed_feed(data_lines(read_landing(spark, tables_dir)), "accounts")


def parties_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed relation lines with the relation feed's declared typed schema."""
    return typed_feed(data_lines(read_landing(spark, tables_dir)), "parties")


def addresses_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed address lines with the address feed's declared typed schema."""
    return typed_feed(data_lines(read_landing(spark, tables_dir)), "party_address")


def landing_feed_ingest(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Validate landed files, load valid rows into typed feed tables, quarantine the rest.

    Returns one row per file: feed, file_name, data_lines, loaded, rejected.
    """
    store = LandingStore(spark, store_dir or fresh_dir(spark, "landing_store"))
    store.ingest(read_landing(spark, tables_dir))
    return store.file_report()


def landing_quarantine(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every rejected data line with the first rule it breaks, as kept in the quarantine.

    The lines are written by the ingest run into the store's quarantine,
    apart from the loaded rows, and read back from there.
    """
    store = LandingStore(spark, store_dir or fresh_dir(spark, "landing_store"))
    store.ingest(read_landing(spark, tables_dir))
    return store.quarantine()
