"""Closure risk: which active accounts are likely to close within the next loads.

Each account's dated states (one per load date with rows) become training
examples.  Features come from the account's own history: its age, how often
its fields changed, how many relations and distinct parties it has, and which
optional fields are missing.  The label says whether the account is closed
(``active_ind = 0``) in some state within ``horizon_days`` after an active
state.  A logistic regression is fit with Spark ML on examples whose horizon
is fully observed, checked on a held-out set of accounts, and applied to each
account's current state.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgernest.operators.state import TRACKED_ACCOUNT_FIELDS, daily_states
from ledgernest.sources.feeds import read_feed

NUMERIC_FEATURES = (
    "age_days", "changes_so_far", "branch_changes", "relation_rows", "distinct_parties",
    "no_title_2", "no_tax_id", "no_branch",
)


def account_features(accounts: DataFrame, parties: DataFrame) -> DataFrame:
    """Per account and load date with rows: history features, the state's activity and the next states."""
    states = daily_states(accounts)
    w = Window.partitionBy("account_id").orderBy("load_date")
    changed = [
        F.when(F.lag(f).over(w).isNull() & F.col(f).isNull(), 0)
        .when(~F.lag(f).over(w).eqNullSafe(F.col(f)) & (F.row_number().over(w) > 1), 1).otherwise(0)
        for f in TRACKED_ACCOUNT_FIELDS
    ]
    step = states.select(
        "account_id", "load_date", "active_ind", "source_sys",
        sum(changed).alias("n_changed"),
        changed[TRACKED_ACCOUNT_FIELDS.index("branch_code")].alias("branch_changed"),
        (F.unix_date("load_date") - F.unix_date(F.to_date("account_start_date"))).cast("double").alias("age_days"),
        F.col("legal_title_2").isNull().cast("double").alias("no_title_2"),
        F.col("tax_id").isNull().cast("double").alias("no_tax_id"),
        F.col("branch_code").isNull().cast("double").alias("no_branch"),
    )
    # Relations delivered on a date without an account row count from the next state on.
    dated = step.withColumn("is_state", F.lit(True)).unionByName(relation_history(parties), allowMissingColumns=True)
    so_far = Window.partitionBy("account_id").orderBy("load_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column).over(so_far), F.lit(0)).cast("double")

    return dated.select(
        "account_id", "load_date", "active_ind", F.coalesce("source_sys", F.lit("?")).alias("source_sys"),
        F.coalesce("age_days", F.lit(0.0)).alias("age_days"),
        total("n_changed").alias("changes_so_far"),
        total("branch_changed").alias("branch_changes"),
        total("rel_rows").alias("relation_rows"),
        total("new_parties").alias("distinct_parties"),
        "no_title_2", "no_tax_id", "no_branch", "is_state",
    ).where("is_state").drop("is_state")


def relation_history(parties: DataFrame) -> DataFrame:
    """Per account and load date: relation rows, and parties related to the account for the first time."""
    per_party = parties.where(F.col("account_id").isNotNull()).groupBy("account_id", "party_id", "load_date").count()
    first = F.row_number().over(Window.partitionBy("account_id", "party_id").orderBy("load_date")) == 1
    return per_party.withColumn("is_new", first & F.col("party_id").isNotNull()).groupBy("account_id", "load_date").agg(
        F.sum("count").alias("rel_rows"), F.count_if("is_new").alias("new_parties")
    )


def labelled_examples(features: DataFrame, horizon_days: int) -> DataFrame:
    """Active states whose next ``horizon_days`` are observed, labelled 1 when the account closes in them."""
    day = F.unix_date("load_date")
    ahead = Window.partitionBy("account_id").orderBy(day).rangeBetween(1, horizon_days)
    last_day = features.agg(F.max(day).alias("last")).collect()[0].last
    closes = F.min("active_ind").over(ahead) == 0
    return (
        features.withColumn("label", F.coalesce(closes, F.lit(False)).cast("double"))
        .where((F.col("active_ind") == 1) & (day <= F.lit(last_day - horizon_days)))
    )


def closure_model(examples: DataFrame):
    """Fit a logistic regression on the history features and a one-hot source system."""
    stages = [
        StringIndexer(inputCol="source_sys", outputCol="source_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["source_index"], outputCols=["source_vector"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "source_vector"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(examples)


def closure_risk_model(
    spark: SparkSession, tables_dir: str, horizon_days: int = 7, holdout: float = 0.2
) -> DataFrame:
    """Closure probability of each currently active account, with the model's held-out AUC.

    Accounts, not rows, are split into training and held-out sets (by a hash
    of the id), so no account's history leaks into its own evaluation.
    """
    accounts = read_feed(spark, tables_dir, "accounts")
    parties = read_feed(spark, tables_dir, "parties")
    features = account_features(accounts, parties).where(F.col("account_id").isNotNull())
    features = features.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else features.cache()
    examples = labelled_examples(features, horizon_days)
    bucket = F.pmod(F.xxhash64("account_id"), F.lit(100))
    train = examples.where(bucket >= int(holdout * 100))
    test = examples.where(bucket < int(holdout * 100))
    model = closure_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    latest = Window.partitionBy("account_id").orderBy(F.col("load_date").desc())
    current = (
        features.withColumn("rn", F.row_number().over(latest))
        .where((F.col("rn") == 1) & (F.col("active_ind") == 1)).drop("rn")
    )
    scored = model.transform(current)
    return scored.select(
        "account_id", "load_date",
        vector_to_array("probability")[1].alias("closure_probability"),
        F.lit(float(auc)).alias("holdout_auc"),
    )
