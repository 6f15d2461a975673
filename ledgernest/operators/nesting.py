"""Joins and nesting that turn relations and addresses into one array per account.

Plan shape, with no broadcast: relations and addresses are shuffled on
``party_id`` for the enrichment join, the enriched rows are shuffled once on
``account_id`` for the nesting aggregate, and the account rows are shuffled on
``account_id`` to meet the nested rows, whose partitioning the join reuses.

Rows with a null join key can never match, yet a hash shuffle would send all
of them to one task.  They therefore bypass the join through a union instead
of entering the shuffle.  A hot non-null key (a custodian party named by a
large share of all relations) is found by a pre-aggregated count: its rows are
spread over salt values and meet a copy of their few right-side rows per salt,
so no task receives the whole key.  Keys just below the threshold are left to
adaptive execution's skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgernest.functions.changes import insert_change
from ledgernest.operators.projections import RELATION_FIELDS
from ledgernest.storage import checkpoint_root


def _null_columns_like(df: DataFrame, template: DataFrame, names: list[str]) -> DataFrame:
    types = {f.name: f.dataType for f in template.schema.fields}
    return df.select("*", *[F.lit(None).cast(types[n]).alias(n) for n in names])


def _all_present(keys: tuple[str, ...]):
    condition = F.col(keys[0]).isNotNull()
    for key in keys[1:]:
        condition = condition & F.col(key).isNotNull()
    return condition


def left_join_skipping_null_keys(left: DataFrame, right: DataFrame, keys: str | tuple[str, ...]) -> DataFrame:
    """Left outer equi-join on ``keys`` in which null-key left rows never shuffle.

    Right rows with a null key are dropped (they match nothing); left rows with
    a null in any key are appended with null right-side columns.
    """
    keys = (keys,) if isinstance(keys, str) else tuple(keys)
    extra = [c for c in right.columns if c not in keys]
    present = _all_present(keys)
    matched = left.where(present).join(right.where(present), list(keys), "left")
    unmatched = _null_columns_like(left.where(~present), right, extra)
    return matched.unionByName(unmatched)


# A value that is held by just its threshold of rows is expected this often in the sample.
SAMPLED_PER_KEY = 1_000


def heavy_keys(df: DataFrame, column: str, least: int) -> DataFrame | None:
    """(value, rows) of all values of ``column`` held by at least ``least`` rows, or None without any; null is no value.

    A sample names the candidates, and only their rows are counted, so no
    shuffle carries every value.  A candidate needs half of its expected rows in
    the sample, which a heavy value misses about once in 10^50 cases.  A small
    ``least`` makes the sample the whole table.
    """
    if df.count() < least:
        return None
    checkpoint_root(df.sparkSession)
    share = min(1.0, SAMPLED_PER_KEY / least)
    values = df.where(F.col(column).isNotNull()).select(column)
    sample = values.sample(share, seed=1) if share < 1 else values
    counted = sample.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    candidates = counted.where(F.col("rows") >= share * least / (2 if share < 1 else 1))
    if share < 1:
        candidates = values.join(candidates.select(column), column).groupBy(column).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= least)
    heavy = candidates.checkpoint()
    return None if heavy.isEmpty() else heavy


def left_join_splitting_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: str | tuple[str, ...],
    hot_column: str,
    hot: DataFrame | None,
    rows_per_salt: int,
) -> DataFrame:
    """Left outer join on ``keys`` in which each key of ``hot`` is spread over many tasks.

    ``hot`` is a table of :func:`heavy_keys`.  A hot key gets a salt for every
    ``rows_per_salt`` of its rows, and 64 at least.  Its left rows take one each,
    by a hash of the row, so that a repeated task deals them alike; its right
    rows are copied once per salt.
    """
    keys = (keys,) if isinstance(keys, str) else tuple(keys)
    if hot is None:
        return left_join_skipping_null_keys(left, right, keys)
    salts = F.greatest(F.lit(64), F.ceil(F.col("rows") / rows_per_salt)).cast("int")
    # A hot key holds at least its threshold of rows, so a trillion rows have a million hot keys at most: some 16 MB.
    salted = F.broadcast(hot.select(hot_column, salts.alias("_salts")))
    count = F.coalesce("_salts", F.lit(1))
    own = F.pmod(F.xxhash64(*left.columns), count).cast("int")
    dealt = left.join(salted, hot_column, "left").withColumn("_salt", own).drop("_salts")
    copied = right.join(salted, hot_column, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), count - 1))).drop("_salts")
    return left_join_skipping_null_keys(dealt, copied, (*keys, "_salt")).drop("_salt")


# Keys that are sent to every executor at most, some 50 bytes each.
FEW_KEYS = 5_000_000


def rows_with_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``keys``, a table of that one column.

    Up to ``FEW_KEYS`` keys go to the rows, so that long texts stay where they
    are; more of them meet the rows in a shuffle.
    """
    checkpoint_root(df.sparkSession)
    keys = keys.select(column).checkpoint()
    return df.join(F.broadcast(keys) if keys.count() <= FEW_KEYS else keys, column, "left_semi")


def enrich_relations(
    relations: DataFrame,
    addresses: DataFrame,
    keys: tuple[str, ...] = ("party_id",),
    hot_parties: DataFrame | None = None,
    rows_per_salt: int = 1_000_000,
) -> DataFrame:
    """Pair every relation with each address of its party (left outer on party_id).

    A relation whose party has no address, or has a null party_id, is kept once
    with null address columns.  Repeats multiply.  ``hot_parties`` is a
    table of :func:`heavy_keys`; the relations of these parties are salted.
    """
    return left_join_splitting_hot_keys(relations, addresses, keys, "party_id", hot_parties, rows_per_salt)


def relation_counts(relations: DataFrame, addresses: DataFrame) -> DataFrame:
    """(account_id, relation_elements): how many elements an account's nested relations have, without building them."""
    paired = enrich_relations(relations.select("account_id", "party_id"), addresses.select("party_id"))
    return paired.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count(F.lit(1)).alias("relation_elements"))


# Raw fields of one relation element, in element order; the change wrappers
# are added after the shuffles, so constant texts never cross the network.
RAW_ELEMENT_FIELDS = ("party_id", "relation_type", "relation_start_date", "address")


def _raw_element() -> F.Column:
    return F.struct(*RAW_ELEMENT_FIELDS)


def wrap_element(raw: F.Column) -> F.Column:
    """A relation element with each value wrapped as an INSERT change.

    A relation without an address keeps a null ``partyAddress``; an address
    whose fields are all null is still an address (its value prints as ``{}``).
    """
    values = (raw["party_id"], raw["relation_type"], raw["relation_start_date"])
    wrapped = [insert_change(v).alias(name) for name, v in zip(RELATION_FIELDS, values)]
    address = F.when(raw["address"].isNotNull(), insert_change(raw["address"])).alias("partyAddress")
    return F.struct(*wrapped, address)


def _sorted_elements(party_order: str | None) -> F.Column:
    # Raw elements sort exactly as wrapped ones would: the wrappers add only
    # constants, and a missing address (null) sorts before any address.
    element = _raw_element()
    if party_order is None:
        ordered = F.sort_array(F.collect_list(element))
        return F.transform(ordered, wrap_element)
    ordered = F.sort_array(F.collect_list(F.struct(F.col(party_order).alias("o"), element.alias("e"))))
    return F.transform(ordered, lambda item: wrap_element(item["e"]))


def nest_relations(
    enriched: DataFrame,
    keys: tuple[str, ...] = ("account_id",),
    party_order: str | None = None,
) -> DataFrame:
    """One row per non-null account key with its ``partyRelations`` array.

    ``enriched`` holds raw relation rows with their ``address`` struct (null
    when the party has none).  Elements are sorted by their fields, which
    orders them by party id, relation type, start, then the address fields,
    nulls and a missing address first; the order is therefore repeatable,
    whatever the input order.  When ids travel as text, ``party_order`` names
    a numeric party id column that leads the sort so that ids still sort as
    numbers.  The sort and the wrapping run per group on the executors.
    """
    condition = _all_present(tuple(keys))
    return enriched.where(condition).groupBy(*keys).agg(_sorted_elements(party_order).alias("partyRelations"))


def refuse_endless_accounts(relations: DataFrame, addresses: DataFrame, keys: tuple[str, ...], join_keys: tuple[str, ...], most: int) -> None:
    """Raises an error naming accounts with more than ``most`` relation elements under one key, which no single value can hold.

    A relation gives one element for each address of its party, and one if there
    is none.  The party with most addresses tells how many relations an account
    needs at least to pass the limit; only the elements of such accounts are counted.
    """
    of_party = addresses.where(_all_present(join_keys)).groupBy(*join_keys).agg(F.count(F.lit(1)).alias("addresses"))
    most_addresses = of_party.agg(F.max("addresses")).first()[0] or 1
    large = heavy_keys(relations, "account_id", most // most_addresses + 1)
    if large is None:
        return
    own = relations.join(large.select("account_id"), "account_id").groupBy(*dict.fromkeys((*keys, *join_keys))).agg(F.count(F.lit(1)).alias("rows"))
    counted = own.join(of_party, list(join_keys), "left").groupBy(*keys).agg(F.sum(F.col("rows") * F.coalesce("addresses", F.lit(1))).alias("elements"))
    endless = counted.where(F.col("elements") > most).orderBy(F.desc("elements")).limit(20).collect()
    if endless:
        named = ", ".join(f"{r['account_id']} ({r['elements']} relation elements)" for r in endless)
        raise ValueError(f"accounts too large for one event, to be published in parts: {named}")


def attach_relations(contracts: DataFrame, nested: DataFrame, keys: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """Attach nested relations to every contract row, keeping contracts without any.

    ``partyRelations`` stays null (and so absent from the JSON) for an account
    with no relation and for a null account id.
    """
    return left_join_skipping_null_keys(contracts, nested, keys)


def attach_metadata(df: DataFrame, event_type: str, major: int = 1, minor: int = 0) -> DataFrame:
    """Attach the event metadata constants to every row.

    The constants are literal columns: the same rows as a cross join with a
    one-row table, without a nested-loop join or a broadcast.
    """
    return df.select(
        "*",
        F.lit(event_type).alias("eventType"),
        F.lit(major).cast("bigint").alias("majorSchemaVersion"),
        F.lit(minor).cast("bigint").alias("minorSchemaVersion"),
    )
