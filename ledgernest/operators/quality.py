"""Feed quality operators: profiles, repeats, late rows and orphans.

Every operator is a partial-then-final aggregation or an anti join, so work is
combined map-side before any shuffle and hot keys are pre-aggregated in each
task.  Rows with null keys never enter a join shuffle: they are routed through
a union instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgernest.functions.values import digits_to_int

# White-space characters counted as blank: those Unicode marks as spaces or
# separators (tab to carriage return, file/group/record/unit separators,
# space, next line, no-break space, ogham space, en quad to hair space, line
# and paragraph separators, narrow no-break, medium mathematical, ideographic).
BLANK_PATTERN = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*"
)

DAY_MICROS = 86_400_000_000


def is_blank(text: Column) -> Column:
    """True for a non-null text that is empty or only white space."""
    return text.isNotNull() & F.regexp_like(text, F.lit(r"\A" + BLANK_PATTERN + r"\z"))


def column_profile(df: DataFrame, table_name: str, group: str = "load_date") -> DataFrame:
    """Rows, nulls and blank text per ``group`` value and column, in one pass.

    All counters are computed by one aggregation (partial sums per task, then
    one shuffle of one row per task and group) and unpivoted afterwards.
    """
    fields = [f for f in df.schema.fields if f.name != group]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.sum(F.col(f.name).isNull().cast("bigint")).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.sum(is_blank(F.col(f.name)).cast("bigint")).alias(f"_b{i}"))
    counted = df.groupBy(group).agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"_n{i}").alias("null_count"),
            (F.col(f"_b{i}") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("bigint")).alias("blank_count"),
        )
        for i, f in enumerate(fields)
    ])
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.col(group),
        F.col("_rows").alias("row_count"),
        F.inline(entries),
    ).select("table_name", group, "column_name", "row_count", "null_count", "blank_count")


def duplicate_counts(df: DataFrame, table_name: str, landing_column: str = "ingested_at") -> DataFrame:
    """Rows, exact repeats and repeats apart from the landing time, of one table.

    Rows are first counted per distinct full row (map-side combined), then the
    distinct rows are counted per content; nulls compare equal in grouping.
    """
    content = [c for c in df.columns if c != landing_column]
    exact = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    by_content = exact.groupBy(*content).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"))
    totals = by_content.agg(
        F.sum("n").alias("rows"), F.sum("k").alias("exact_rows"), F.count(F.lit(1)).alias("content_rows")
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("rows") - F.col("exact_rows"), F.lit(0)).cast("bigint").alias("exact_duplicates"),
        F.coalesce(F.col("rows") - F.col("content_rows"), F.lit(0)).cast("bigint").alias("content_duplicates"),
    )


def arrival_delays(df: DataFrame, table_name: str, late_after_days: int = 2) -> DataFrame:
    """Per load date: rows, rows landed ``late_after_days`` or more after it, worst delay.

    Delays are measured from midnight UTC of the load date, in whole days
    rounded down, independent of the session time zone.
    """
    start = F.unix_date("load_date").cast("bigint") * F.lit(DAY_MICROS)
    delay = F.unix_micros("ingested_at") - start
    return df.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((delay >= F.lit(late_after_days * DAY_MICROS)).cast("bigint")).alias("late_rows"),
        F.max(F.floor(delay / F.lit(DAY_MICROS))).cast("int").alias("max_delay_days"),
    ).select(F.lit(table_name).alias("table_name"), "load_date", "rows", "late_rows", "max_delay_days")


def orphans(rows: DataFrame, key: str, known: DataFrame, null_reason: str, unknown_reason: str) -> DataFrame:
    """Rows whose ``key`` is null or absent from ``known``, with the reason.

    Null-key rows skip the join entirely.  ``known`` brings its keys as they
    are, repeats included: the join then reads both sides straight from their
    shuffles, so adaptive execution can split a key that holds many rows.
    """
    keys = known.select(key).where(F.col(key).isNotNull())
    unknown = rows.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
    nulls = rows.where(F.col(key).isNull())
    return (
        unknown.select(*rows.columns, F.lit(unknown_reason).alias("reason"))
        .unionByName(nulls.select(*rows.columns, F.lit(null_reason).alias("reason")))
    )


def keys_without_match(rows: DataFrame, key: str, other: DataFrame, aggs: list[Column]) -> DataFrame:
    """Per distinct non-null ``key`` of ``rows`` absent from ``other``: the given aggregates."""
    counted = rows.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    present = other.select(key).where(F.col(key).isNotNull()).distinct()
    return counted.join(present, key, "left_anti")


def postal_code_changes(addresses: DataFrame) -> DataFrame:
    """Distinct postal code texts the integer reading alters or loses, with row counts."""
    code = F.col("postal_code")
    typed = digits_to_int(code)
    altered = addresses.where(code.isNotNull() & (typed.isNull() | (typed.cast("string") != code)))
    return altered.groupBy("postal_code").agg(F.count(F.lit(1)).alias("rows")).select(
        "postal_code",
        digits_to_int(code).alias("typed_value"),
        F.when(digits_to_int(code).isNull(), F.lit("not_numeric")).otherwise(F.lit("leading_zero")).alias("reason"),
        "rows",
    )


def repeated_keys(accounts: DataFrame, landing_column: str = "ingested_at") -> DataFrame:
    """(account_id, load_date) pairs delivered more than once, with distinct contents."""
    content = [c for c in accounts.columns if c != landing_column]
    per_content = accounts.where(F.col("account_id").isNotNull()).groupBy(*content).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_content.groupBy("account_id", "load_date")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_contents"))
        .where(F.col("rows") > 1)
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
