"""How far the values of a column moved between two loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgernest.storage import fresh_dir

_ORDERED = {"byte", "short", "integer", "long", "date", "timestamp"}


def _value(df: DataFrame, name: str):
    """A column's value as (number, text), which sort as the column does, null first."""
    kind = df.schema[name].dataType.typeName()
    column = F.col(name)
    number = F.unix_micros(column) if kind == "timestamp" else F.unix_date(column) if kind == "date" else column
    ordered = kind in _ORDERED
    return F.struct((number if ordered else F.lit(None)).cast("bigint").alias("number"), (F.lit(None) if ordered else column).cast("string").alias("text"))


def load_distances(table: DataFrame, columns: list[str], load: str = "load_date") -> DataFrame:
    """(load_date, column_name, rows, previous_rows, distance) of every load but the first.

    The distance is the greatest difference, over all values, between the two
    loads' shares of rows up to that value (Kolmogorov-Smirnov).  It is exact:
    equal values are counted first, the counts are sorted over all tasks, and
    each sorted part adds up its own, from the sum of the parts before it.
    """
    spark = table.sparkSession
    sizes = table.groupBy(load).agg(F.count(F.lit(1)).alias("rows"))
    in_order = Window.orderBy(load)  # one row per load
    loads = sizes.select(load, "rows", F.lag("rows").over(in_order).alias("previous_rows"), F.lead(load).over(in_order).alias("next"))
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _value(table, c).alias("value")) for c in columns])).alias("at")
    counts = table.select(load, entries).groupBy(load, "at.column_name", "at.value").agg(F.count(F.lit(1)).alias("n"))
    # Every load is compared with the one before it and the one after it.
    sides = F.explode(F.array(F.struct(F.col(load).alias("of"), F.col("n").alias("own"), F.lit(0).alias("before")), F.struct(F.col("next").alias("of"), F.lit(0).alias("own"), F.col("n").alias("before"))))
    both = counts.join(F.broadcast(loads.select(load, "next")), load).select("column_name", "value", sides.alias("side")).where("side.of IS NOT NULL")
    merged = both.groupBy("column_name", F.col("side.of").alias(load), "value").agg(F.sum("side.own").alias("own"), F.sum("side.before").alias("before"))
    path = fresh_dir(spark, "value_counts")  # written, so that the parts stay as they are
    merged.repartitionByRange("column_name", load, "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    parts = spark.read.parquet(path)
    group = ["column_name", load]
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(*group, "part").agg(F.sum("own").alias("own"), F.sum("before").alias("before"))
    offsets = sums.select(*group, "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_offset") for c in ("own", "before")])
    running = Window.partitionBy(*group, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = parts.select(*group, "part", F.sum("own").over(running).alias("own"), F.sum("before").over(running).alias("before")).join(offsets, [*group, "part"])
    shares = reached.join(F.broadcast(loads.where("previous_rows IS NOT NULL")), load)
    gap = F.abs((F.col("own") + F.col("own_offset")) / F.col("rows") - (F.col("before") + F.col("before_offset")) / F.col("previous_rows"))
    return shares.groupBy(load, "column_name", "rows", "previous_rows").agg(F.max(gap).alias("distance"))
