"""A copy of the feeds for test environments, with everything personal masked."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.functions.masking import masked_id, masked_text
from ledgernest.operators.quality import is_blank
from ledgernest.sources.feeds import FEEDS, read_feed
from ledgernest.storage import fresh_dir

MASKED_IDS = ("account_id", "party_id")
MASKED_TEXTS = ("legal_title_1", "legal_title_2", "tax_id", "address_line_1", "address_line_2", "postal_code")


def masked_feed(feed: DataFrame, secret: str) -> DataFrame:
    """The feed with its ids and personal texts masked; nulls, blank texts and other columns stay.

    A value has the same mask wherever it stands in columns of one name, so
    joins and groups give the same rows as before.
    """
    masks = {c: masked_id(F.col(c), secret, c) for c in MASKED_IDS if c in feed.columns}
    masks |= {c: F.when(is_blank(F.col(c)), F.col(c)).otherwise(masked_text(F.col(c), secret, c)) for c in MASKED_TEXTS if c in feed.columns}
    return feed.withColumns(masks)


def masked_feed_copy(spark: SparkSession, tables_dir: str, secret: str | None = None, database: str | None = None) -> DataFrame:
    """Write the masked feeds as tables of a database and return their rows, with null where a feed lacks a column.

    Without a ``secret`` the run takes a random one, which is kept nowhere; its
    masks can't be made again.  An existing table is an error, never replaced.
    """
    secret = secret or secrets.token_hex(32)
    database = database or f"masked_feeds_{secrets.token_hex(4)}"
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{fresh_dir(spark, database)}'")
    shown = ("load_date", "ingested_at", *MASKED_IDS, *MASKED_TEXTS)
    kinds = {"load_date": "date", "ingested_at": "timestamp", **dict.fromkeys(MASKED_IDS, "bigint")}
    copies = []
    for feed in FEEDS:
        masked_feed(read_feed(spark, tables_dir, feed), secret).write.saveAsTable(f"`{database}`.{feed}", format="parquet", mode="error")
        copy = spark.table(f"`{database}`.{feed}")
        columns = [F.col(c) if c in copy.columns else F.lit(None).cast(kinds.get(c, "string")).alias(c) for c in shown]
        copies.append(copy.select(F.lit(feed).alias("feed"), *columns))
    return copies[0].unionByName(copies[1]).unionByName(copies[2])
