"""Closure risk model: held-out accuracy on invented histories with a planted signal."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgernest.plans import risk
from ledgernest.schemas import stored_schema


def test_model_learns_planted_signal(spark, scratch):
    # made-up histories: accounts of source "RSK" with no tax id close a few days later
    rows = []
    utc = dt.timezone.utc
    for i in range(600):
        risky = i % 3 == 0
        for day in range(1, 21):
            closed = risky and day >= 12
            rows.append((
                dt.date(2024, 1, day), 0 if closed else 1, 6_000_000_000 + i, "RSK" if risky else "DEP",
                dt.datetime(2015, 1, 1, tzinfo=utc), "Name", None, "TIN", None if risky else "X1",
                "BR01", "Peru", dt.datetime(2024, 1, day, 23, tzinfo=utc),
            ))
    accounts = spark.createDataFrame(rows, stored_schema("accounts"))
    parties = spark.createDataFrame([], stored_schema("parties"))
    features = risk.account_features(accounts, parties)
    examples = risk.labelled_examples(features, 7)
    bucket = F.pmod(F.xxhash64("account_id"), F.lit(100))
    model = risk.closure_model(examples.where(bucket >= 20))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(examples.where(bucket < 20)))
    assert auc > 0.9


def test_scores_are_probabilities(spark, data_root):
    scored = risk.closure_risk_model(spark, os.path.join(data_root, "odd"))
    rows = scored.collect()
    assert rows and all(0.0 <= r.closure_probability <= 1.0 for r in rows)
    assert len({r.account_id for r in rows}) == len(rows)


def test_model_beats_chance_on_feed_history(spark, data_root):
    scored = risk.closure_risk_model(spark, os.path.join(data_root, "sf0.01"))
    auc = scored.select("holdout_auc").first().holdout_auc
    assert auc > 0.65


def test_relations_of_dates_without_account_rows_count(spark):
    # made-up history: states on days 1 and 5; relations on days 3 (two parties, one of them twice), 5 and 6
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    states = [(dt.date(2024, 1, d), 1, 7, "DEP", at, "Name", None, "TIN", "X1", "BR01", "Peru", at) for d in (1, 5)]
    related = [(dt.date(2024, 1, d), 7, p, "F-N", None, at) for d, p in ((3, 1), (3, 1), (3, 2), (5, 1), (6, 3))]
    features = risk.account_features(
        spark.createDataFrame(states, stored_schema("accounts")), spark.createDataFrame(related, stored_schema("parties"))
    )
    found = {r.load_date.day: (r.relation_rows, r.distinct_parties) for r in features.collect()}
    assert found == {1: (0.0, 0.0), 5: (4.0, 2.0)}
