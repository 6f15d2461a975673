"""Account snapshots, nightly changes and comparisons of two runs."""

from __future__ import annotations

import collections
import json
import os

import pytest

from ledgernest.plans import events, snapshots
from tests import brute


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def masked(messages):
    return {r.key: brute.mask(r.value) for r in messages.collect() if r.value is not None}


def test_replay_counts_equal_messages(spark, odd):
    same = snapshots.event_replay_diff(spark, odd, "2999-01-01T00:00:00Z").collect()
    assert same and all(r.first_events == r.second_events == r.equal_events for r in same)
    # made-up messages: the same text twice against once, and a changed one
    head = '{"eventHeader":{"eventIdentifier":"%s","eventType":"Contract","eventDateTime":"%s"},"payload":%d}'
    first = spark.createDataFrame([(1, head % ("a", "x", 1)), (1, head % ("b", "x", 1)), (None, head % ("c", "x", 3))], "key bigint, value string")
    second = spark.createDataFrame([(1, head % ("d", "y", 1)), (1, head % ("e", "y", 2))], "key bigint, value string")
    assert {tuple(r) for r in snapshots.replay_difference(first, second).collect()} == {(1, 2, 2, 1), (None, 1, 0, 0)}


def shuffled_columns(df):
    """Names of all columns that the shuffles of a plan move."""
    found, nodes = set(), [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            found |= {node.output().apply(k).name() for k in range(node.output().size())}
        nodes += [node.children().apply(k) for k in range(node.children().size())]
    return found


@pytest.mark.parametrize("few", [5_000_000, 0])
def test_changes_between_snapshots_move_no_unchanged_text(spark, monkeypatch, few):
    monkeypatch.setattr("ledgernest.operators.nesting.FEW_KEYS", few)
    # made-up messages: one stays, one changes, one goes and one is new
    before, after = (spark.createDataFrame(rows, "key bigint, value string") for rows in ([(1, "a"), (2, "b"), (3, "c")], [(1, "a"), (2, "x"), (4, "d")]))
    found = snapshots.snapshot_changes(before, after)
    assert {tuple(r) for r in found.collect()} == {(2, "x"), (3, None), (4, "d")}
    assert few == 0 or "key" in shuffled_columns(found) and "value" not in shuffled_columns(found)


def test_nightly_messages_turn_the_earlier_snapshot_into_the_next(spark, odd, scratch, monkeypatch):
    publish = snapshots.snapshot_changes

    def stopped(before, after):
        raise RuntimeError("stopped")

    monkeypatch.setattr(snapshots, "snapshot_changes", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        snapshots.nightly_landing_events(spark, odd, scratch)
    monkeypatch.setattr(snapshots, "snapshot_changes", publish)
    changes = snapshots.nightly_landing_events(spark, odd, scratch).collect()
    assert changes and len({r.key for r in changes}) == len(changes)
    state = masked(snapshots.account_snapshot_events(spark, odd))
    for r in changes:
        if r.value is None:
            del state[r.key]
        else:
            assert state.get(r.key) != brute.mask(r.value)
            state[r.key] = brute.mask(r.value)
    assert state == masked(spark.read.schema("key bigint, value string").json(f"{scratch}/snapshots/run=1"))
    assert snapshots.nightly_landing_events(spark, odd, scratch).count() == 0


def test_daily_topic_events_read_the_environments_database(spark, odd):
    from ledgernest.sources.catalog import register_feeds

    with pytest.raises(Exception, match="ledgernest_prod"):
        events.daily_topic_events(spark, None, "prod")
    register_feeds(spark, odd, "ledgernest_qa")
    from_files, from_tables = (events.daily_topic_events(spark, odd, name).collect() for name in ("local", "qa"))
    assert from_files and collections.Counter((r.key, brute.mask(r.value)) for r in from_files) == \
        collections.Counter((r.key, brute.mask(r.value)) for r in from_tables)
    assert events.daily_topic_events(spark, odd, load_date="1999-01-01").count() == 0
