"""Corrections of published dates and masked copies of the feeds."""

from __future__ import annotations

import collections
import datetime as dt

from pyspark.sql import functions as F

from ledgernest.operators.envelope import without_run_values
from ledgernest.plans import corrections, masking
from ledgernest.plans.events import daily_messages
from ledgernest.sources.feeds import FEEDS, read_feed, read_feeds


def counted(messages):
    return collections.Counter(map(tuple, messages.select("load_date", "key", without_run_values(F.col("value"))).collect()))


def test_corrections_are_what_late_rows_changed(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    feeds = read_feeds(spark, tables)
    dates = [r.load_date for r in feeds[0].select("load_date").distinct().collect()]
    early = [feed.where("ingested_at < timestampadd(DAY, 2, cast(load_date AS timestamp))") for feed in feeds]
    assert all(0 < a.count() < b.count() for a, b in zip(early, feeds))
    want = counted(daily_messages(*feeds, dates)) - counted(daily_messages(*early, dates))
    found = corrections.late_event_corrections(spark, tables, scratch)
    assert want and counted(found) == want
    first = spark.read.text(f"{scratch}/messages/run=0").count()
    assert corrections.late_event_corrections(spark, tables, scratch).count() == 0
    assert spark.read.text(f"{scratch}/messages/run=0").count() == first


def test_each_published_message_cancels_one_equal_message(spark):
    # made-up messages: 1 was published once and now comes three times, 2 is unchanged, 3 is new
    day, schema = dt.date(2024, 1, 1), "load_date date, key bigint, value string"
    published = spark.createDataFrame([(day, 1, "a"), (day, 2, "b")], schema)
    messages = spark.createDataFrame([(day, 1, "a")] * 3 + [(day, 2, "b"), (day, 3, "c")], schema)
    left = corrections.unpublished(messages, published)
    assert sorted((r.key, r.value) for r in left.collect()) == [(1, "a"), (1, "a"), (3, "c")]
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "broadcast" in plan  # texts of published messages stay where they are


def test_masks_keep_links_and_hide_values(spark, data_root):
    tables = f"{data_root}/odd"
    found = masking.masked_feed_copy(spark, tables, "made-up secret").collect()
    again = collections.Counter(masking.masked_feed_copy(spark, tables, "made-up secret").collect())
    assert collections.Counter(found) == again
    masks, seen = collections.defaultdict(dict), collections.defaultdict(set)
    for feed in FEEDS:
        database = spark.catalog.listDatabases("masked_feeds_*")[0].name
        copy = spark.table(f"{database}.{feed}")
        rows = read_feed(spark, tables, feed)
        assert copy.dtypes == rows.dtypes
        unmasked = [c for c in rows.columns if c not in masking.MASKED_IDS + masking.MASKED_TEXTS]
        assert not copy.select(unmasked).exceptAll(rows.select(unmasked)).count()
        both = masking.masked_feed(rows.select("*", *[F.col(c).alias(f"was_{c}") for c in rows.columns]), "made-up secret").collect()
        assert collections.Counter(tuple(r)[: len(rows.columns)][:2] for r in both) == collections.Counter(tuple(r)[:2] for r in (
            masking.masked_feed(rows, "made-up secret").collect()))
        for r in both:
            for c in masking.MASKED_IDS + masking.MASKED_TEXTS:
                if c in rows.columns:
                    old, new = r[f"was_{c}"], r[c]
                    if old is None or (isinstance(old, str) and not old.strip()):
                        assert new == old
                    else:
                        assert masks[c].setdefault(old, new) == new
                        seen[c].add(old)
    for c, of_column in masks.items():
        assert len(set(of_column.values())) == len(of_column) and not set(of_column.values()) & seen[c]
    other = masking.masked_feed(read_feed(spark, tables, "parties"), "another secret").where("party_id IS NOT NULL").select("party_id").distinct()
    assert not {r.party_id for r in other.collect()} & set(masks["party_id"].values())


def test_extreme_ids_have_masks_of_their_own(spark):
    ids = [0, 1, -1, 2**63 - 1, -(2**63), 2**32, 2**32 - 1, -(2**32)]
    df = spark.createDataFrame([(dt.date(2024, 1, 1), i) for i in ids], "load_date date, account_id bigint")
    assert len({r.account_id for r in masking.masked_feed(df, "made-up secret").collect()} - set(ids)) == len(ids)
