"""Feed tables in a catalog database.

The feeds can live as tables of a named database instead of folders.
:func:`register_feeds` registers existing feed files as external tables, so no
data is copied; :func:`read_catalog_feeds` reads the three tables by name.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from ledgernest.sources.feeds import FEEDS
from ledgernest.storage import fresh_dir


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def database_of(tables_dir: str) -> str:
    """The database name used for a folder of feed files when none is given: one database per folder."""
    return f"ledgernest_feeds_{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"


def register_feeds(spark: SparkSession, tables_dir: str, database: str) -> None:
    """Register ``<tables_dir>/<feed>.parquet`` as external tables of ``database``.

    The database gets its own location under the checkpoint root, so creating
    it never writes into the working directory.  Existing tables are never
    replaced: one that already reads the same folder stays, any other raises.
    """
    if not spark.catalog.databaseExists(database):
        location = fresh_dir(spark, f"catalog-{database}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{location}'")
    for feed in FEEDS:
        name = f"{_quote(database)}.{_quote(feed)}"
        path = f"{tables_dir.rstrip('/')}/{feed}.parquet"
        if spark.catalog.tableExists(f"{database}.{feed}"):
            described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
            if described is None or described.data_type.removeprefix("file:") != path.removeprefix("file:"):
                raise ValueError(f"{database}.{feed} exists and reads other data; register the feeds in another database")
        else:
            spark.catalog.createTable(f"{database}.{feed}", path=path, source="parquet")


def read_catalog_feeds(spark: SparkSession, database: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three feed tables of ``database``; a missing table raises an error naming it."""
    return tuple(spark.table(f"{_quote(database)}.{_quote(feed)}") for feed in FEEDS)


def catalog_source(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Register the feeds in ``database``, read them back by name and count their rows."""
    from pyspark.sql import functions as F

    database = database or database_of(tables_dir)
    register_feeds(spark, tables_dir, database)
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(feed).alias("table_name"), "row_count")
        for feed, df in zip(FEEDS, read_catalog_feeds(spark, database))
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


CATALOG_SOURCE_SQL = """
SELECT 'accounts' AS table_name, count(*) AS row_count FROM accounts
UNION ALL SELECT 'parties', count(*) FROM parties
UNION ALL SELECT 'party_address', count(*) FROM party_address
"""
