"""Linking records: connected groups of accounts, shared and near-duplicate addresses.

* Accounts linked through shared parties are grouped by connected components,
  computed by min-label propagation with pointer jumping.  Each party only
  links its accounts to its smallest account (a star), so no group ever emits
  all of its pairs; each round's labels are checkpointed to the session's
  checkpoint directory, which bounds the lineage and survives lost executors.
* Near-duplicate addresses are found with MinHash signatures over character
  3-grams, split into bands; only forms sharing a whole band are compared, and
  every candidate is then verified with the exact Jaccard index.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgernest.storage import checkpoint_root

# The MinHash UDF runs on Python workers; ship this module's code by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A broadcast side is used only when its row count is at most this.
BROADCAST_ROWS = 1_000_000


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def party_stars(relations: DataFrame, max_accounts: int) -> tuple[DataFrame, DataFrame]:
    """Star edges (account_id, hub) per party with at most ``max_accounts`` accounts, and all linked accounts.

    Parties with more accounts (custodian-like) link nothing.  Their ids are
    removed from the relation pairs before the pairs meet the per-party hub,
    with a broadcast anti join when their count is small enough (it is at most
    the number of pairs divided by ``max_accounts``) and a shuffled one beyond.
    """
    pairs = _checkpointed(
        relations.where(F.col("party_id").isNotNull() & F.col("account_id").isNotNull())
        .select("party_id", "account_id").distinct()
    )
    stats = pairs.groupBy("party_id").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.min("account_id").alias("hub")
    )
    ignored = stats.where(F.col("n_accounts") > max_accounts).select("party_id")
    n_ignored = ignored.count()
    side = F.broadcast(ignored) if n_ignored <= BROADCAST_ROWS else ignored
    kept = pairs.join(side, "party_id", "left_anti")
    hubs = stats.where(F.col("n_accounts") <= max_accounts).select("party_id", "hub")
    edges = kept.join(hubs, "party_id").where(F.col("account_id") != F.col("hub"))
    nodes = pairs.select(F.col("account_id").alias("node")).distinct()
    return edges.select(F.col("account_id").alias("src"), F.col("hub").alias("dst")), nodes


def _propagate_and_jump(both: DataFrame, labels: DataFrame) -> DataFrame:
    """One step: take the smallest neighbour label, then the label's own label."""
    offered = (
        both.join(labels.withColumnRenamed("node", "dst").select("dst", "label"), "dst")
        .groupBy("src").agg(F.min("label").alias("offer"))
    )
    spread = labels.join(offered.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.least("label", F.coalesce("offer", "label")).alias("label"), "before"
    )
    parent = spread.select(F.col("node").alias("label"), F.col("label").alias("parent_label"))
    return spread.join(parent, "label", "left").select(
        "node", F.least("label", F.coalesce("parent_label", "label")).alias("label"), "before"
    )


def connected_components(edges: DataFrame, nodes: DataFrame, steps_per_round: int = 1) -> DataFrame:
    """(node, component) where component is the smallest node id connected to the node.

    Each step sets a node's label to the smallest label among itself and its
    neighbours, then to its label's own label (pointer jumping).  Labels only
    decrease and stay inside the component; the loop ends when a round changes
    no label, which is when every component carries its minimum.  Each round
    runs ``steps_per_round`` steps and is checkpointed.
    """
    both = _checkpointed(
        edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
    )
    labels = _checkpointed(nodes.select("node", F.col("node").alias("label")))
    while True:
        current = labels.select("node", "label", F.col("label").alias("before"))
        for _ in range(steps_per_round):
            current = _propagate_and_jump(both, current)
        current = _checkpointed(current)
        changed = current.where(F.col("label") != F.col("before")).limit(1).count()
        labels = current.select("node", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def account_groups(accounts: DataFrame, relations: DataFrame, max_accounts: int = 1000) -> DataFrame:
    """Per distinct account id of ``accounts``: its linked-ownership group and group size."""
    edges, nodes = party_stars(relations, max_accounts)
    components = connected_components(edges, nodes)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    grouped = components.join(sizes, "component").select(
        F.col("node").alias("account_id"), F.col("component").alias("group_id"), "group_size"
    )
    ids = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    return ids.join(grouped, "account_id", "left").select(
        "account_id",
        F.coalesce("group_id", "account_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
    )


def shared_forms(keyed_forms: DataFrame, key: str = "party_id", form: str = "address_key") -> DataFrame:
    """Normal forms held by two or more keys, with the count and the sorted keys."""
    return (
        keyed_forms.where(F.col(form).isNotNull())
        .groupBy(form)
        .agg(F.count(F.lit(1)).alias("parties"), F.sort_array(F.collect_list(key)).alias("party_ids"))
        .where(F.col("parties") >= 2)
    )


def trigrams(text: F.Column) -> F.Column:
    """The distinct character 3-grams of a text (empty for texts shorter than 3)."""
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1))), lambda i: F.substring(text, i, 3)
    )
    return F.when(F.length(text) >= 3, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


# MinHash permutations are multiply-shift hashes h(x) = (a * x + b) >> 32 on
# unsigned 64-bit gram hashes, with random odd multipliers a: one multiply-add
# and one shift per gram and permutation.
_SHIFT = np.uint64(32)
# Odd multiplier folding a band's MinHash values into one 64-bit band hash.
_BAND_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _signature_bands(bands: int, rows: int, seed: int = 20240131, chunk: int = 2048):
    rng = np.random.default_rng(seed)
    a = (rng.integers(0, 1 << 63, size=(bands * rows, 1), dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
    b = rng.integers(0, 1 << 63, size=(bands * rows, 1), dtype=np.uint64)

    def band_hashes(gram_hashes: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(gram_hashes), chunk):
            part = gram_hashes.iloc[start:start + chunk]
            lengths = np.fromiter((len(g) for g in part), dtype=np.int64, count=len(part))
            flat = np.concatenate(part.to_numpy()).astype(np.int64).view(np.uint64)
            starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            with np.errstate(over="ignore"):
                permuted = (a * flat + b) >> _SHIFT
                signature = np.minimum.reduceat(permuted, starts, axis=1)
                grouped = signature.reshape(bands, rows, -1)
                folded = np.zeros(grouped[:, 0, :].shape, dtype=np.uint64)
                for k in range(rows):
                    folded = folded * _BAND_MULTIPLIER + grouped[:, k, :]
            out.extend(folded.T.view(np.int64).tolist())
        return pd.Series(out, index=gram_hashes.index)

    return band_hashes


def minhash_bands(grams: F.Column, bands: int, rows: int) -> F.Column:
    """``bands`` band hashes of a non-empty gram set, each folding ``rows`` MinHash values.

    Grams are hashed on the JVM; a vectorized pandas UDF then computes the
    signatures of a whole Arrow batch with a few numpy operations.
    """
    band_hashes = _signature_bands(bands, rows)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def hashed(gram_hashes: pd.Series) -> pd.Series:
        return band_hashes(gram_hashes)

    return hashed(F.transform(grams, lambda g: F.xxhash64(g)))


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    """Exact Jaccard index of two distinct-element arrays."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_pairs(
    keyed_forms: DataFrame,
    threshold: float = 0.9,
    bands: int = 16,
    rows: int = 8,
    key: str = "party_id",
    form: str = "address_key",
) -> DataFrame:
    """Key pairs (a < b) whose forms have a 3-gram Jaccard index of at least ``threshold``.

    Distinct forms are compared once: forms sharing a band are candidates and
    are verified exactly, so every pair returned qualifies.  With 16 bands of
    8 rows a pair at Jaccard 0.9 becomes a candidate with probability above
    0.9998 (1 - (1 - 0.9**8)**16).  Keys holding the very same form pair with each other directly
    (their index is 1).  Forms shorter than three characters have no 3-grams
    and pair with nothing.
    """
    spark = keyed_forms.sparkSession
    keyed = _checkpointed(keyed_forms.where(F.length(form) >= 3).select(key, form, F.xxhash64(form).alias("form_id")))
    forms = _checkpointed(keyed.select("form_id", form).distinct().withColumn("size", F.size(trigrams(F.col(form)))))
    # Signatures are CPU work: spread the forms over all cores before hashing,
    # and keep the band table so the self-join below does not hash twice.
    spread = max(spark.sparkContext.defaultParallelism, forms.rdd.getNumPartitions())
    buckets = _checkpointed(
        forms.repartition(spread)
        .select("form_id", "size", F.posexplode(minhash_bands(trigrams(F.col(form)), bands, rows)).alias("band", "bucket"))
    )
    # Each side below grows with the input, though Spark may estimate it as small: none is
    # broadcast.  Texts travel instead of their grams, which take many times the room.
    # Two sets of grams are at most as alike as their sizes.
    candidates = (
        buckets.alias("x").join(buckets.alias("y").hint("merge"), ["band", "bucket"])
        .where(F.col("x.form_id") < F.col("y.form_id"))
        .where(F.least("x.size", "y.size") / F.greatest("x.size", "y.size") >= threshold)
        .select(F.col("x.form_id").alias("fa"), F.col("y.form_id").alias("fb"))
        .distinct()
    )
    scored = (
        candidates
        .join(forms.select(F.col("form_id").alias("fa"), F.col(form).alias("form_a")).hint("merge"), "fa")
        .join(forms.select(F.col("form_id").alias("fb"), F.col(form).alias("form_b")).hint("merge"), "fb")
        .select("fa", "fb", trigrams(F.col("form_a")).alias("ga"), trigrams(F.col("form_b")).alias("gb"))
        .select("fa", "fb", jaccard(F.col("ga"), F.col("gb")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    holders = keyed.select(key, "form_id")
    across = (
        scored.join(holders.select(F.col(key).alias("ka"), F.col("form_id").alias("fa")).hint("merge"), "fa")
        .join(holders.select(F.col(key).alias("kb"), F.col("form_id").alias("fb")).hint("merge"), "fb")
        .where(F.col("ka") != F.col("kb"))
        .select(F.least("ka", "kb").alias("a"), F.greatest("ka", "kb").alias("b"), "similarity")
    )
    same = (
        keyed.alias("x").join(keyed.alias("y").hint("merge"), ["form_id", form])
        .where(F.col(f"x.{key}") < F.col(f"y.{key}"))
        .select(F.col(f"x.{key}").alias("a"), F.col(f"y.{key}").alias("b"), F.lit(1.0).alias("similarity"))
    )
    return (
        across.unionByName(same)
        .groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
        .select(F.col("a").alias(f"{key}_a"), F.col("b").alias(f"{key}_b"), "similarity")
    )
