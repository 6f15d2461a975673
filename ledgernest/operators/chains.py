"""Shortest chains of shared parties from given accounts to all that they reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgernest.storage import checkpoint_root


def shortest_chains(relations: DataFrame, starts: DataFrame, max_accounts: int = 1000) -> DataFrame:
    """(account_id, distance, previous_account_id, party_id) of every account that a chain joins to one of ``starts``.

    Two accounts are linked when a party with at most ``max_accounts`` accounts
    has both.  ``distance`` counts the links of the shortest chain;
    ``previous_account_id`` is the smallest linked account one link nearer, and
    ``party_id`` the smallest party that links the two.  Both are null for the
    starts themselves.

    The search goes outwards, one link a round.  A party passes on only its
    smallest account of the last round, as that is the one its other accounts
    would choose, and each party does so once; so no pairs of accounts are made.
    """
    checkpoint_root(relations.sparkSession)
    pairs = relations.select("account_id", "party_id").where("account_id IS NOT NULL AND party_id IS NOT NULL").distinct().checkpoint()
    linking = pairs.groupBy("party_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n").between(2, max_accounts)).select("party_id")
    links = pairs.join(linking, "party_id").checkpoint()
    frontier = starts.where("account_id IS NOT NULL").distinct().select("account_id", F.lit(0).alias("distance"), F.lit(None).cast("bigint").alias("previous_account_id"), F.lit(None).cast("bigint").alias("party_id")).checkpoint()
    rounds, open_links = [frontier], links
    while not frontier.isEmpty():
        reached = open_links.join(frontier.select("account_id"), "account_id").groupBy("party_id").agg(F.min("account_id").alias("previous_account_id")).checkpoint()
        offered = open_links.join(reached, "party_id").groupBy("account_id").agg(F.min(F.struct("previous_account_id", "party_id")).alias("link"))
        # Accounts of earlier rounds have no open party left.
        found = offered.join(frontier.select("account_id"), "account_id", "left_anti")
        frontier = found.select("account_id", F.lit(len(rounds)).alias("distance"), "link.*").checkpoint()
        rounds.append(frontier)
        # Parties pass an account on once; what is left shrinks from round to round.
        open_links = open_links.join(reached, "party_id", "left_anti").checkpoint()
    result = rounds[0]
    for more in rounds[1:]:
        result = result.unionByName(more)
    return result
