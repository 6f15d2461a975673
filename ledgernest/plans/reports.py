"""Feed reports for data-quality monitoring, reconciliation and sizing.

Each job reads the feed tables of ``tables_dir``.  Where a report's result is
stated exactly, a DuckDB query computing the same result over views named
after the tables sits beside it (``*_SQL``); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgernest.operators import quality as Q
from ledgernest.operators.drift import load_distances
from ledgernest.plans.events import build_events
from ledgernest.operators.envelope import encode_messages
from ledgernest.schemas import ACCOUNT_COLUMNS, ADDRESS_COLUMNS, PARTY_COLUMNS
from ledgernest.sources.feeds import FEEDS, read_feed, read_feeds

_STORED_COLUMNS = {
    "accounts": ACCOUNT_COLUMNS + ("ingested_at",),
    "parties": PARTY_COLUMNS + ("ingested_at",),
    "party_address": ADDRESS_COLUMNS + ("ingested_at",),
}
_TEXT_COLUMNS = {
    "source_sys", "legal_title_1", "legal_title_2", "tax_id_type", "tax_id", "branch_code", "country",
    "relation_type", "address_line_1", "address_line_2", "city", "postal_code", "country_of_address",
}


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and blank texts per feed, load date and column."""
    return Q.union_all([Q.column_profile(read_feed(spark, tables_dir, f), f) for f in FEEDS])


def _feed_quality_sql() -> str:
    parts = []
    for feed in FEEDS:
        for column in _STORED_COLUMNS[feed]:
            if column == "load_date":
                continue
            blank = (
                f"count(*) FILTER (WHERE regexp_full_match({column}, '{Q.BLANK_PATTERN}'))"
                if column in _TEXT_COLUMNS else "CAST(NULL AS BIGINT)"
            )
            parts.append(
                f"SELECT '{feed}' AS table_name, load_date, '{column}' AS column_name, "
                f"count(*) AS row_count, count(*) - count({column}) AS null_count, {blank} AS blank_count "
                f"FROM {feed} GROUP BY load_date"
            )
    return "\nUNION ALL\n".join(parts)


FEED_QUALITY_REPORT_SQL = _feed_quality_sql()


def feed_drift_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each column's values moved since the load before, and whether that is more than chance.

    ``shifted`` is set where two loads with equally distributed values differ as
    much about once in a thousand times.
    """
    found = []
    for feed in FEEDS:
        columns = [c for c in _STORED_COLUMNS[feed] if c not in ("load_date", "ingested_at", "account_id", "party_id")]
        found.append(load_distances(read_feed(spark, tables_dir, feed), columns).select(F.lit(feed).alias("table_name"), "*"))
    sizes = F.col("rows").cast("double"), F.col("previous_rows").cast("double")
    limit = 1.95 * F.sqrt((sizes[0] + sizes[1]) / (sizes[0] * sizes[1]))
    return Q.union_all(found).select("table_name", "load_date", "column_name", "rows", "previous_rows", "distance", (F.col("distance") > limit).alias("shifted"))


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats and repeats apart from landing time, per feed."""
    return Q.union_all([Q.duplicate_counts(read_feed(spark, tables_dir, f), f) for f in FEEDS])


def _duplicate_sql() -> str:
    parts = []
    for feed in FEEDS:
        content = ", ".join(c for c in _STORED_COLUMNS[feed] if c != "ingested_at")
        parts.append(
            f"SELECT '{feed}' AS table_name, count(*) AS rows, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed})) AS exact_duplicates, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {content} FROM {feed})) AS content_duplicates "
            f"FROM {feed}"
        )
    return "\nUNION ALL\n".join(parts)


DUPLICATE_FEED_ROWS_SQL = _duplicate_sql()


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landing two or more days after their load date, and the worst delay, per feed and date."""
    return Q.union_all([Q.arrival_delays(read_feed(spark, tables_dir, f), f) for f in FEEDS])


LATE_ARRIVALS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS table_name, load_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) >= ((load_date - DATE '1970-01-01') + 2) * 86400000000) AS late_rows,
       CAST(max(floor((epoch_us(ingested_at) - (load_date - DATE '1970-01-01') * 86400000000) / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM {feed} GROUP BY load_date"""
    for feed in FEEDS
)


def orphan_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relation rows whose account is null or never delivered."""
    accounts, parties, _ = read_feeds(spark, tables_dir)
    return Q.orphans(parties, "account_id", accounts, "null_account", "unknown_account")


ORPHAN_RELATIONS_SQL = """
SELECT p.*, CASE WHEN p.account_id IS NULL THEN 'null_account' ELSE 'unknown_account' END AS reason
FROM parties p
WHERE p.account_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id)
"""


def orphan_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address rows whose party is null or has no relation on any load date."""
    _, parties, addresses = read_feeds(spark, tables_dir)
    return Q.orphans(addresses, "party_id", parties, "null_party", "unknown_party")


ORPHAN_ADDRESSES_SQL = """
SELECT d.*, CASE WHEN d.party_id IS NULL THEN 'null_party' ELSE 'unknown_party' END AS reason
FROM party_address d
WHERE d.party_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM parties p WHERE p.party_id = d.party_id)
"""


def accounts_without_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with no relation at all, with their number of account rows."""
    accounts, parties, _ = read_feeds(spark, tables_dir)
    return Q.keys_without_match(accounts, "account_id", parties, [F.count(F.lit(1)).alias("account_rows")])


ACCOUNTS_WITHOUT_PARTIES_SQL = """
SELECT account_id, count(*) AS account_rows FROM accounts a
WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM parties p WHERE p.account_id = a.account_id)
GROUP BY account_id
"""


def parties_without_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related parties with no address, with their accounts and relation rows."""
    _, parties, addresses = read_feeds(spark, tables_dir)
    return Q.keys_without_match(
        parties, "party_id", addresses,
        [F.count_distinct("account_id").alias("accounts"), F.count(F.lit(1)).alias("relation_rows")],
    ).select("party_id", "accounts", "relation_rows")


PARTIES_WITHOUT_ADDRESS_SQL = """
SELECT party_id, count(DISTINCT account_id) AS accounts, count(*) AS relation_rows FROM parties p
WHERE party_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM party_address d WHERE d.party_id = p.party_id)
GROUP BY party_id
"""


def postal_code_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal code texts that the integer profile alters (leading zero) or loses (not numeric)."""
    return Q.postal_code_changes(read_feed(spark, tables_dir, "party_address"))


POSTAL_CODE_LOSS_SQL = """
WITH typed AS (
  SELECT postal_code,
         CASE WHEN regexp_full_match(postal_code, '[0-9]{1,9}') THEN CAST(postal_code AS INTEGER) END AS typed_value
  FROM party_address WHERE postal_code IS NOT NULL
)
SELECT postal_code, any_value(typed_value) AS typed_value,
       CASE WHEN any_value(typed_value) IS NULL THEN 'not_numeric' ELSE 'leading_zero' END AS reason,
       count(*) AS rows
FROM typed
WHERE typed_value IS NULL OR CAST(typed_value AS VARCHAR) <> postal_code
GROUP BY postal_code
"""


def repeated_account_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts delivered more than once in one load, with their distinct contents."""
    return Q.repeated_keys(read_feed(spark, tables_dir, "accounts"))


REPEATED_ACCOUNT_KEYS_SQL = """
WITH c AS (
  SELECT load_date, active_ind, account_id, source_sys, account_start_date, legal_title_1, legal_title_2,
         tax_id_type, tax_id, branch_code, country, count(*) AS n
  FROM accounts WHERE account_id IS NOT NULL
  GROUP BY ALL
)
SELECT account_id, load_date, sum(n)::BIGINT AS rows, count(*) AS distinct_contents
FROM c GROUP BY account_id, load_date HAVING sum(n) > 1
"""


def event_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date: account rows read, events emitted, relations read, attached and dropped.

    Every input is reduced to one row per load date before the final joins, so
    those joins move a handful of rows.
    """
    accounts, parties, _ = read_feeds(spark, tables_dir)
    per_date = accounts.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("account_rows"),
        F.sum((F.col("active_ind") == 1).cast("bigint")).alias("events"),
    )
    relation_rows = parties.groupBy("load_date").agg(F.count(F.lit(1)).alias("relation_rows"))
    active_keys = (
        accounts.where((F.col("active_ind") == 1) & F.col("account_id").isNotNull())
        .select("load_date", "account_id").distinct()
    )
    attached = (
        parties.where(F.col("account_id").isNotNull())
        .select("load_date", "account_id")
        .join(active_keys, ["load_date", "account_id"], "left_semi")
        .groupBy("load_date").agg(F.count(F.lit(1)).alias("relations_attached"))
    )
    report = per_date.join(relation_rows, "load_date", "left").join(attached, "load_date", "left")
    rows = F.coalesce(F.col("relation_rows"), F.lit(0))
    done = F.coalesce(F.col("relations_attached"), F.lit(0))
    return report.select(
        "load_date", "account_rows", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        rows.cast("bigint").alias("relation_rows"), done.cast("bigint").alias("relations_attached"),
        (rows - done).cast("bigint").alias("relations_dropped"),
    )


EVENT_RECONCILIATION_SQL = """
WITH a AS (SELECT load_date, count(*) AS account_rows, count(*) FILTER (WHERE active_ind = 1) AS events
           FROM accounts GROUP BY load_date),
     r AS (SELECT load_date, count(*) AS relation_rows FROM parties GROUP BY load_date),
     k AS (SELECT DISTINCT load_date, account_id FROM accounts WHERE active_ind = 1 AND account_id IS NOT NULL),
     t AS (SELECT p.load_date, count(*) AS relations_attached FROM parties p
           WHERE EXISTS (SELECT 1 FROM k WHERE k.load_date = p.load_date AND k.account_id = p.account_id)
           GROUP BY p.load_date)
SELECT a.load_date, a.account_rows, a.events, coalesce(r.relation_rows, 0) AS relation_rows,
       coalesce(t.relations_attached, 0) AS relations_attached,
       coalesce(r.relation_rows, 0) - coalesce(t.relations_attached, 0) AS relations_dropped
FROM a LEFT JOIN r USING (load_date) LEFT JOIN t USING (load_date)
"""


def _sized_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = build_events(*read_feeds(spark, tables_dir), keep=("load_date",))
    with_count = events.withColumn(
        "relation_elements", F.coalesce(F.col("relation_elements"), F.lit(0)).cast("int")
    )
    messages = encode_messages(with_count, keep=("load_date", "relation_elements"))
    return messages.withColumn("value_bytes", F.octet_length("value").cast("bigint"))


def oversized_events(spark: SparkSession, tables_dir: str, limit_bytes: int = 1_000_000) -> DataFrame:
    """Messages longer than ``limit_bytes`` in UTF-8, which a broker would refuse."""
    sized = _sized_messages(spark, tables_dir)
    return sized.where(F.col("value_bytes") > limit_bytes).select(
        "key", "load_date", "relation_elements", "value_bytes"
    )


def event_size_profile(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Message size quantiles per load date (approximate, rank error 1/accuracy) and exact maximum."""
    sized = _sized_messages(spark, tables_dir)
    q = F.percentile_approx("value_bytes", [0.5, 0.9, 0.99], accuracy)
    profile = sized.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("events"), q.alias("q"), F.max("value_bytes").alias("max_bytes")
    )
    return profile.select(
        "load_date", "events",
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"), "max_bytes",
    )


def _ranked(counted: DataFrame, order: list, top: int) -> DataFrame:
    # The top rows are taken per task and merged (a top-k, not a full sort);
    # the rank is then numbered over at most ``top`` rows.
    best = counted.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_accounts_by_relations(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The accounts with most relation rows, whose events are the largest."""
    parties = read_feed(spark, tables_dir, "parties").where(F.col("account_id").isNotNull())
    counted = parties.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("relation_rows"), F.count_distinct("party_id").alias("distinct_parties")
    )
    ranked = _ranked(counted, [F.col("relation_rows").desc(), F.col("account_id").asc()], top)
    return ranked.select("rank", "account_id", "relation_rows", "distinct_parties")


TOP_ACCOUNTS_BY_RELATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY relation_rows DESC, account_id) AS INTEGER) AS rank, *
FROM (SELECT account_id, count(*) AS relation_rows, count(DISTINCT party_id) AS distinct_parties
      FROM parties WHERE account_id IS NOT NULL GROUP BY account_id)
ORDER BY relation_rows DESC, account_id LIMIT 100
"""


def party_fanout(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """Parties linked to the most accounts: custodian-like keys that skew joins and groups."""
    parties = read_feed(spark, tables_dir, "parties").where(F.col("party_id").isNotNull())
    counted = parties.groupBy("party_id").agg(
        F.count_distinct("account_id").alias("accounts"), F.count(F.lit(1)).alias("relation_rows")
    )
    order = [F.col("accounts").desc(), F.col("relation_rows").desc(), F.col("party_id").asc()]
    return _ranked(counted, order, top).select("rank", "party_id", "accounts", "relation_rows")


PARTY_FANOUT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY accounts DESC, relation_rows DESC, party_id) AS INTEGER) AS rank, *
FROM (SELECT party_id, count(DISTINCT account_id) AS accounts, count(*) AS relation_rows
      FROM parties WHERE party_id IS NOT NULL GROUP BY party_id)
ORDER BY accounts DESC, relation_rows DESC, party_id LIMIT 100
"""


def approx_distinct_parties(spark: SparkSession, tables_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Per load date: exact relation rows and HyperLogLog++ estimates of distinct parties and accounts."""
    parties = read_feed(spark, tables_dir, "parties")
    return parties.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("relation_rows"),
        F.approx_count_distinct("party_id", relative_error).cast("double").alias("approx_parties"),
        F.approx_count_distinct("account_id", relative_error).cast("double").alias("approx_accounts"),
    )
