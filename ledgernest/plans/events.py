"""The account event job and its variants.

``build_messages`` is the job's core: conform the three feeds, project them
into change fields, enrich relations with addresses, nest them per account,
attach them to the account rows, wrap everything in the envelope and encode
it as (key, value).  It is one lazy plan with four shuffles and no Python
evaluation; before it, a sample looks for custodian parties, whose rows are
salted, and for accounts too large for one message.  The variants
differ only in their input selection and profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.functions.changes import address_value
from ledgernest.operators.envelope import DEFAULT_EVENT_TYPE, assemble_events, encode_messages
from ledgernest.operators.nesting import (
    attach_metadata,
    attach_relations,
    enrich_relations,
    heavy_keys,
    nest_relations,
    refuse_endless_accounts,
)
from ledgernest.operators.projections import project_contracts
from ledgernest.profiles import TYPED, Profile, text_profile
from ledgernest.sinks.messages import publish_to_topic, read_json_lines, topic_records, write_json_lines
from ledgernest.sources.catalog import database_of, read_catalog_feeds, register_feeds
from ledgernest.sources.feeds import conform_feed, read_feeds
from ledgernest.storage import fresh_dir


# A party's relations are salted once it holds this many rows.
HOT_PARTY_ROWS = 1_000_000
# The most elements of one event: each takes about 430 bytes, and a text value ends at 2 GiB.
MOST_RELATIONS = 4_000_000


def nested_relations(
    parties: DataFrame,
    addresses: DataFrame,
    profile: Profile = TYPED,
    by_load_date: bool = False,
    hot_party_rows: int | None = HOT_PARTY_ROWS,
    most_relations: int = MOST_RELATIONS,
) -> DataFrame:
    """Per account (and load date, when asked): its sorted relations.

    Columns: the keys, ``partyRelations`` (the array) and ``relation_elements``
    (its length).  Parties with at least ``hot_party_rows`` relation rows
    (custodians) are joined to their addresses with salting; ``None`` turns that
    off.  An account with more than ``most_relations`` elements is an error that names
    it, raised before any event is built; see :mod:`ledgernest.plans.split`.
    """
    keys = ("load_date", "account_id") if by_load_date else ("account_id",)
    extra = ("load_date",) if by_load_date else ()
    order = None
    if profile.ids_as_text:
        order = "party_order"
        parties = parties.withColumn(order, F.col("party_id").try_cast("bigint"))
    relations = conform_feed(parties, "parties", profile.feed_profile, keep=(order,) if order else ()).select(
        "account_id", "party_id", "relation_type", "relation_start_date", *extra, *((order,) if order else ())
    )
    c = F.col
    address = address_value(
        c("address_line_1"), c("address_line_2"), c("city"),
        c("postal_code"), c("country_of_address"), c("address_start_date"),
    )
    address_rows = conform_feed(addresses, "party_address", profile.feed_profile).select(
        "party_id", *extra, address.alias("address")
    )
    join_keys = ("load_date", "party_id") if by_load_date else ("party_id",)
    refuse_endless_accounts(relations, address_rows, keys, join_keys, most_relations)
    hot_parties = None if hot_party_rows is None else heavy_keys(relations, "party_id", hot_party_rows)
    enriched = enrich_relations(relations, address_rows, join_keys, hot_parties, hot_party_rows or HOT_PARTY_ROWS)
    nested = nest_relations(enriched, keys, party_order=order)
    return nested.withColumn("relation_elements", F.size("partyRelations").cast("int"))


def build_events(
    accounts: DataFrame,
    parties: DataFrame,
    addresses: DataFrame,
    profile: Profile = TYPED,
    event_type: str = DEFAULT_EVENT_TYPE,
    event_id: Column | None = None,
    event_time: Column | None = None,
    by_load_date: bool = False,
    keep: tuple[str, ...] = (),
    hot_party_rows: int | None = HOT_PARTY_ROWS,
    most_relations: int = MOST_RELATIONS,
) -> DataFrame:
    """One event row (eventHeader, keys, payload) per selected account row.

    With ``by_load_date`` an account row only receives relations of its own
    load date, and addresses only pair with relations of their load date.
    ``relation_elements``, the number of relations, travels along.
    """
    selected = accounts.where(F.col("active_ind") == 1) if profile.active_only else accounts
    keys = ("load_date", "account_id") if by_load_date else ("account_id",)
    carried = tuple(dict.fromkeys(("load_date",) + tuple(keep)))
    nested = nested_relations(parties, addresses, profile, by_load_date, hot_party_rows, most_relations)
    return contract_events(
        conform_feed(selected, "accounts", profile.feed_profile), nested, keys, carried,
        profile, event_type, event_id, event_time,
    )


# Account columns the contract fields are built from.
CONTRACT_INPUTS = (
    "source_sys", "account_start_date", "legal_title_1", "legal_title_2",
    "tax_id_type", "tax_id", "branch_code", "country",
)


def contract_events(
    accounts: DataFrame,
    nested: DataFrame,
    keys: tuple[str, ...],
    carried: tuple[str, ...],
    profile: Profile = TYPED,
    event_type: str = DEFAULT_EVENT_TYPE,
    event_id: Column | None = None,
    event_time: Column | None = None,
) -> DataFrame:
    """Attach nested relations to conformed account rows and assemble their events.

    Account rows cross the join shuffle with their raw columns; the contract
    change fields are built after the join.
    """
    raw = accounts.select("account_id", *[c for c in carried if c != "account_id"], *CONTRACT_INPUTS)
    joined = attach_relations(raw, nested, keys)
    contracts = project_contracts(joined, keep=(*carried, "partyRelations", "relation_elements"))
    with_meta = attach_metadata(contracts, event_type)
    return assemble_events(with_meta, profile, event_id, event_time, keep=carried)


def build_messages(
    accounts: DataFrame,
    parties: DataFrame,
    addresses: DataFrame,
    profile: Profile = TYPED,
    event_type: str = DEFAULT_EVENT_TYPE,
    event_id: Column | None = None,
    event_time: Column | None = None,
    by_load_date: bool = False,
    keep: tuple[str, ...] = (),
    hot_party_rows: int | None = HOT_PARTY_ROWS,
    most_relations: int = MOST_RELATIONS,
) -> DataFrame:
    """(key, value) messages, one per selected account row (``keep`` columns first)."""
    events = build_events(
        accounts, parties, addresses, profile, event_type, event_id, event_time, by_load_date, keep,
        hot_party_rows, most_relations,
    )
    return encode_messages(events, profile, keep=keep)


def emit_messages(spark: SparkSession, messages: DataFrame, output_dir: str, schema: str) -> DataFrame:
    """Write messages as JSON Lines (replacing the folder) and return what was written.

    Reading the folder back pins the random event ids and the event time, so
    every later action sees the same messages.
    """
    write_json_lines(messages, output_dir)
    return read_json_lines(spark, output_dir, schema)


def account_events(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """All account rows as keyed JSON events in the typed profile, written as JSON Lines."""
    accounts, parties, addresses = read_feeds(spark, tables_dir)
    messages = build_messages(accounts, parties, addresses, TYPED)
    target = output_dir or fresh_dir(spark, "account_events")
    return emit_messages(spark, messages, target, "key bigint, value string")


def account_events_text(
    spark: SparkSession,
    tables_dir: str,
    offset: str = "+05:30",
    output_dir: str | None = None,
) -> DataFrame:
    """Active account rows as events in the text profile, timestamps at ``offset``."""
    accounts, parties, addresses = read_feeds(spark, tables_dir)
    messages = build_messages(accounts, parties, addresses, text_profile(offset))
    target = output_dir or fresh_dir(spark, "account_events_text")
    return emit_messages(spark, messages, target, "key string, value string")


def key_value_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of all account rows, (key, value), before any sink."""
    return build_messages(*read_feeds(spark, tables_dir))


def topic_messages(spark: SparkSession, tables_dir: str, topic: str = "contract-events") -> DataFrame:
    """Account events as topic records with a text key, ready for a topic sink."""
    return topic_records(build_messages(*read_feeds(spark, tables_dir)), topic)


# Settings the scheduled job applies per environment when it starts its own
# session; the environment selects settings only, never data.  Adaptive
# execution sizes the shuffles at run time (coalescing small partitions and
# splitting skewed ones), so qa and prod start from many partitions and let
# it merge them toward the advisory size.
_ADAPTIVE = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
ENVIRONMENT_SETTINGS = {
    "local": {**_ADAPTIVE, "spark.sql.shuffle.partitions": "8"},
    "qa": {
        **_ADAPTIVE,
        "spark.sql.shuffle.partitions": "1000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
    },
    "prod": {
        **_ADAPTIVE,
        "spark.sql.shuffle.partitions": "20000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.files.maxPartitionBytes": "512m",
    },
}

DAILY_SCHEMA = "key bigint, value string, load_date date"


def _dates_column(dates) -> Column:
    return F.col("load_date").isin([F.lit(d).cast("date") for d in dates])


def daily_messages(
    accounts: DataFrame,
    parties: DataFrame,
    addresses: DataFrame,
    dates,
    profile: Profile = TYPED,
) -> DataFrame:
    """Messages of the active account rows of the given load dates.

    Every input is filtered to those dates at its scan, before any join, and an
    account row only meets relations and addresses of its own load date.
    Columns: load_date, key, value.
    """
    selected = accounts.where(_dates_column(dates) & (F.col("active_ind") == 1))
    active = Profile(**{**profile.__dict__, "active_only": False})
    return build_messages(
        selected,
        parties.where(_dates_column(dates)),
        addresses.where(_dates_column(dates)),
        active,
        by_load_date=True,
        keep=("load_date",),
    )


def daily_account_events(
    spark: SparkSession,
    tables_dir: str,
    load_date: str = "2024-01-15",
    environment: str = "local",
    output_dir: str | None = None,
) -> DataFrame:
    """The scheduled daily job for one load date, writing that date's folder only.

    Output is written as JSON Lines into the folder ``load_date=<D>``, which is
    replaced as a whole: a rerun leaves nothing of the earlier one, also when
    it has no rows.
    """
    if environment.lower() not in ENVIRONMENT_SETTINGS:
        raise ValueError(f"unknown environment {environment!r}; use local, qa or prod")
    accounts, parties, addresses = read_feeds(spark, tables_dir)
    messages = daily_messages(accounts, parties, addresses, [load_date])
    target = output_dir or fresh_dir(spark, "daily_account_events")
    write_json_lines(messages.drop("load_date"), f"{target}/load_date={load_date}")
    day = F.lit(load_date).cast("date")
    written = read_json_lines(spark, target, DAILY_SCHEMA).where(F.col("load_date") == day)
    return written.select("load_date", "key", "value")


# Where each environment's daily job reads the feeds (a catalog database, or
# files where there is none) and the topic it publishes to.
ENVIRONMENT_DATABASES = {"local": None, "qa": "ledgernest_qa", "prod": "ledgernest_prod"}
ENVIRONMENT_TOPICS = {"local": "contract-events", "qa": "contract-events", "prod": "contract-events"}


def daily_topic_events(
    spark: SparkSession,
    tables_dir: str | None,
    environment: str = "local",
    load_date: str = "2024-01-15",
    bootstrap_servers: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """The daily job from the environment's feeds to its topic: (load_date, topic, key, value).

    All three tables are resolved before anything is written or published.  The
    records are written first, so a retried publish sends the very same ones;
    they are published when a broker is given.
    """
    if environment.lower() not in ENVIRONMENT_TOPICS:
        raise ValueError(f"unknown environment {environment!r}; use local, qa or prod")
    database = ENVIRONMENT_DATABASES[environment.lower()]
    feeds = read_catalog_feeds(spark, database) if database else read_feeds(spark, tables_dir)
    messages = daily_messages(*feeds, [load_date]).drop("load_date")
    records = emit_messages(
        spark, topic_records(messages, ENVIRONMENT_TOPICS[environment.lower()]),
        output_dir or fresh_dir(spark, "daily_topic_events"), "topic string, key string, value string",
    )
    if bootstrap_servers:
        publish_to_topic(records, bootstrap_servers)
    return records.select(F.lit(load_date).cast("date").alias("load_date"), "topic", "key", "value")


def _completed_dates(spark: SparkSession, state_dir: str) -> set:
    try:
        done = spark.read.schema("load_date date").json(f"{state_dir}/completed")
    except Exception as error:  # a first run has no state folder yet
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return set()
        raise
    return {row.load_date for row in done.distinct().collect()}


def incremental_account_events(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    dates_per_run: int = 8,
    max_runs: int | None = None,
) -> DataFrame:
    """Run the daily job for every load date not done yet, oldest first.

    Each run handles up to ``dates_per_run`` pending dates in one Spark job and
    writes each date to its own ``load_date=<D>`` folder with dynamic partition
    overwrite, which replaces any partial output a stopped run left behind.
    Only after the write commits are the dates appended to the completion log
    in ``state_dir``; a restart skips logged dates and redoes the rest.  The
    list of dates pulled to the driver is one row per calendar day.
    ``max_runs`` stops early (to resume later).  Returns all written messages.
    """
    accounts, parties, addresses = read_feeds(spark, tables_dir)
    target = output_dir or fresh_dir(spark, "incremental_account_events")
    state = state_dir or f"{target}/_state"
    done = _completed_dates(spark, state)
    present = sorted(r.load_date for r in accounts.select("load_date").distinct().collect())
    pending = [d for d in present if d not in done]
    runs = 0
    for start in range(0, len(pending), max(1, dates_per_run)):
        if max_runs is not None and runs >= max_runs:
            break
        batch = pending[start:start + dates_per_run]
        messages = daily_messages(accounts, parties, addresses, batch)
        write_json_lines(messages, target, partition_by=("load_date",), replace="partitions")
        active = accounts.where(_dates_column(batch) & (F.col("active_ind") == 1))
        filled = {r.load_date for r in active.select("load_date").distinct().collect()}
        for date in set(batch) - filled:  # nothing was written over what an earlier run may have left
            write_json_lines(messages.limit(0).drop("load_date"), f"{target}/load_date={date}")
        log = spark.createDataFrame([(d,) for d in batch], "load_date date")
        log.coalesce(1).write.mode("append").json(f"{state}/completed")
        runs += 1
    try:
        written = read_json_lines(spark, target, DAILY_SCHEMA)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return spark.createDataFrame([], "load_date date, key bigint, value string")
        raise
    return written.select("load_date", "key", "value")


def catalog_account_events(
    spark: SparkSession,
    tables_dir: str,
    database: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """The account event job reading its inputs as tables of a catalog database.

    With a ``database`` its tables are read as they are, and a missing one is an
    error that names it.  Without one, the given files are registered as
    external tables of a database of their own first.
    """
    if database is None:
        database = database_of(tables_dir)
        register_feeds(spark, tables_dir, database)
    messages = build_messages(*read_catalog_feeds(spark, database))
    target = output_dir or fresh_dir(spark, "catalog_account_events")
    return emit_messages(spark, messages, target, "key bigint, value string")


def topic_records_job(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "contract-events",
    bootstrap_servers: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Account events as records of topic ``topic``, published when a broker is given.

    The records are materialized first, so a retried publish sends the very
    same records (event ids included); see
    :func:`ledgernest.sinks.messages.publish_to_topic` for delivery.
    """
    messages = build_messages(*read_feeds(spark, tables_dir))
    target = output_dir or fresh_dir(spark, "topic_records")
    records = emit_messages(
        spark, topic_records(messages, topic), target, "topic string, key string, value string"
    )
    if bootstrap_servers:
        publish_to_topic(records, bootstrap_servers)
    return records


def event_message_decode(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish account events as JSON Lines, then decode them into flat relation rows."""
    from ledgernest.operators.decode import decode_relations

    return decode_relations(account_events(spark, tables_dir, output_dir))


def account_events_from_csv(
    spark: SparkSession,
    accounts_path: str,
    parties_path: str,
    addresses_path: str,
    output_dir: str,
    load_date: str | None = None,
    active_only: bool = False,
) -> DataFrame:
    """The event job over landed CSV folders, as a feed team runs it on raw files.

    With ``load_date`` only that load is selected in all three feeds (and only
    its active accounts when ``active_only``); messages are written as JSON
    Lines into ``output_dir``, replacing it.
    """
    from ledgernest.sources.feeds import read_csv_feeds

    accounts, parties, addresses = read_csv_feeds(spark, accounts_path, parties_path, addresses_path)
    if load_date is not None:
        day = F.lit(load_date).cast("date")
        accounts, parties, addresses = (df.where(F.col("load_date") == day) for df in (accounts, parties, addresses))
    if active_only:
        accounts = accounts.where(F.col("active_ind") == 1)
    return emit_messages(spark, build_messages(accounts, parties, addresses), output_dir, "key bigint, value string")


# DuckDB statement of the decoded relation rows: one per account row and relation element.
EVENT_MESSAGE_DECODE_SQL = """
SELECT a.account_id AS key, p.party_id, p.relation_type, p.relation_start_date, d.city,
       CASE WHEN regexp_full_match(d.postal_code, '[0-9]{1,9}') THEN CAST(d.postal_code AS INTEGER) END AS postal_code
FROM accounts a
JOIN parties p ON p.account_id = a.account_id
LEFT JOIN party_address d ON d.party_id = p.party_id
"""
