"""Reading the three feeds and conforming them to a declared schema.

Feed tables are read from ``<tables_dir>/<feed>.parquet``; any DataFrame with
the feed's columns can be conformed instead.  Conforming selects the declared
columns in order and converts stored types to the profile's types:

* postal code text to an integer only when it is one to nine ASCII digits;
* a date to midnight UTC where a timestamp is declared;
* numeric ids to decimal text in the text profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgernest.functions.values import digits_to_int, midnight_utc, utc_date
from ledgernest.schemas import feed_schema

FEEDS = ("accounts", "parties", "party_address")


def read_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Stored rows of one feed table, all columns, as landed."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{feed}.parquet")


def read_feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored accounts, parties and party_address tables of one folder."""
    return tuple(read_feed(spark, tables_dir, feed) for feed in FEEDS)


def _convert(column: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    if source == target:
        return column
    if isinstance(target, T.IntegerType) and isinstance(source, T.StringType) and name == "postal_code":
        return digits_to_int(column)
    if isinstance(target, T.TimestampType) and isinstance(source, T.DateType):
        return midnight_utc(column)
    if isinstance(target, T.DateType) and isinstance(source, T.TimestampType):
        return utc_date(column)
    if isinstance(source, T.StringType) and not isinstance(target, T.StringType):
        # Text that does not read as the declared type becomes null, as in a CSV scan.
        return column.try_cast(target)
    return column.cast(target)


def conform_feed(df: DataFrame, feed: str, profile: str = "typed", keep: tuple[str, ...] = ()) -> DataFrame:
    """Select a feed's declared columns in order, typed as ``profile`` declares.

    ``keep`` names extra columns (such as ``ingested_at``) carried unchanged.
    """
    schema = feed_schema(feed, profile)
    source_types = {f.name: f.dataType for f in df.schema.fields}
    columns = [
        _convert(F.col(f.name), source_types[f.name], f.dataType, f.name).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*columns, *keep)


def load_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan headered CSV at a path or glob.

    With a schema, fields bind to columns by position and values that do not
    parse become null while the row is kept; without one, column types are
    inferred from all values, which costs an extra pass over the files.
    """
    reader = spark.read.format("csv").option("header", True)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "PERMISSIVE").option("enforceSchema", True)
    else:
        reader = reader.option("inferSchema", True)
    return reader.load(path)


def read_csv_feeds(
    spark: SparkSession,
    accounts_path: str,
    parties_path: str,
    addresses_path: str,
    profile: str = "typed",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three feeds from headered CSV folders or globs, with their declared schemas.

    Fields bind to the declared columns by position; values that do not parse
    as their declared type are null and the row is kept.
    """
    from ledgernest.schemas import feed_schema

    return (
        load_csv(spark, accounts_path, feed_schema("accounts", profile)),
        load_csv(spark, parties_path, feed_schema("parties", profile)),
        load_csv(spark, addresses_path, feed_schema("party_address", profile)),
    )
