"""A store of loaded landing files: typed feed tables and a quarantine, committed per run.

Each ingest run adds a partition ``run=<run_id>`` to every table of the store: the
typed rows of the three feeds (below it by ``load_date``), the rejected lines
with their reason, and a per-file summary.  Only after all of that is written is
the run committed.  Readers see committed runs only, so a run that stops half-way
leaves nothing visible and its lines are simply ingested again by the next run.

Which lines are finished is recorded by file, as ranges of line numbers.  A run
reads the records of its own files alone, however much has landed before, and
skips what they hold; so re-running adds nothing, and a file may arrive in
several parts.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgernest.operators.landing import typed_feed, validated_lines
from ledgernest.schemas import stored_schema
from ledgernest.sources.feeds import FEEDS

QUARANTINE_SCHEMA = "file_name string, line_no bigint, feed string, line string, reason string"
SUMMARY_SCHEMA = "feed string, file_name string, data_lines bigint, loaded bigint, rejected bigint"
FINISHED_SCHEMA = "file_name string, first_line bigint, last_line bigint"
COMMIT_SCHEMA = "run string"
# Line numbers of a file are put into ranges by blocks of this many, so that no task needs a whole file.
BLOCK_LINES = 1_000_000


def _file_key() -> Column:
    """Names the folder that holds a file's records."""
    return F.lower(F.hex(F.xxhash64("file_name"))).alias("file_key")


def _missing(error: Exception) -> bool:
    text = str(error)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


class LandingStore:
    """Typed feed tables and quarantine built from landed CSV lines, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except Exception as error:
            if _missing(error):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def committed_runs(self) -> list[str]:
        return sorted(r.run for r in self._commits().distinct().collect())

    def _finished_lines(self, landing: DataFrame) -> DataFrame:
        """(file_name, line_no) of the finished lines of the files in ``landing``."""
        keys = sorted(r[0] for r in landing.select(_file_key()).distinct().collect())
        ranges = self._read(f"finished/file_key={{{','.join(keys)}}}", FINISHED_SCHEMA, base="finished")
        return ranges.select("file_name", F.explode(F.sequence("first_line", "last_line")).alias("line_no"))

    def _record_lines(self, lines: DataFrame, run_id: str) -> None:
        """Record lines as finished by a run, which counts once the run is committed."""
        block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
        place = F.dense_rank().over(Window.partitionBy("file_name", "block").orderBy("line_no"))
        runs = lines.select("file_name", _file_key(), "line_no", block).withColumn("gap", F.col("line_no") - place)
        ranges = runs.groupBy("file_key", "file_name", "block", "gap").agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        ranges.select("file_name", "first_line", "last_line", "file_key", F.lit(run_id).alias("run")).repartition("file_key").write.partitionBy(
            "file_key", "run"
        ).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{self.root}/finished")

    def ingest(self, landing: DataFrame, run_id: str | None = None) -> str:
        """Load the lines of ``landing`` that are not finished yet and return the run id."""
        run_id = run_id or uuid.uuid4().hex
        if run_id in self.committed_runs():
            return run_id
        finished = self._finished_lines(landing)
        pending = landing.join(finished, ["file_name", "line_no"], "left_anti")
        # Split and validate once; the written lines cut the lineage for the writes below.
        staged = f"{self.root}/staged/run={run_id}"
        validated_lines(pending).write.mode("overwrite").parquet(staged)
        lines = self.spark.read.parquet(staged)
        valid = lines.where(F.col("reason").isNull())
        tables = {}
        for feed in FEEDS:
            columns = [f.name for f in stored_schema(feed).fields if f.name != "ingested_at"]
            tables[feed] = typed_feed(valid, feed, "stored", keep=("received_at",)).select(*columns, F.col("received_at").alias("ingested_at"))
        tables["quarantine"] = lines.where(F.col("reason").isNotNull()).select("file_name", "line_no", "feed", "line", "reason")
        counts = lines.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.sum(F.col("reason").isNull().cast("bigint")).alias("loaded"),
        )
        # Files seen for the first time are reported even without a data line.
        new_files = landing.select("file_name").distinct().join(finished, "file_name", "left_anti")
        reported = new_files.union(counts.select("file_name")).distinct()
        files = landing.select("feed", "file_name").distinct().join(reported, "file_name")
        tables["summary"] = files.join(counts, "file_name", "left").select(
            "feed", "file_name",
            F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
            F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
            (F.coalesce("data_lines", F.lit(0)) - F.coalesce("loaded", F.lit(0))).cast("bigint").alias("rejected"),
        )

        def save(name: str) -> None:
            writer = tables[name].write.mode("overwrite")
            (writer.partitionBy("load_date") if name in FEEDS else writer).parquet(f"{self.root}/{name}/run={run_id}")

        # The writes are independent Spark jobs; submitting them together lets
        # the scheduler run them side by side.  The run commits only after all
        # of them have succeeded.
        with ThreadPoolExecutor(max_workers=len(tables) + 1) as pool:
            for done in [pool.submit(self._record_lines, pending, run_id), *(pool.submit(save, name) for name in tables)]:
                done.result()
        self.spark.createDataFrame([(run_id,)], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        return run_id

    def _read(self, path: str, schema: str | StructType, base: str | None = None) -> DataFrame:
        """One scan of a table of the store, with the rows of committed runs."""
        given = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        with_run = StructType([*given.fields, StructField("run", StringType())])
        try:
            rows = self.spark.read.schema(with_run).option("basePath", f"{self.root}/{base or path}").parquet(f"{self.root}/{path}")
        except Exception as error:
            if _missing(error):
                return self.spark.createDataFrame([], given)
            raise
        # One short row for each run.
        return rows.join(F.broadcast(self._commits()), "run", "left_semi").select(*given.names)

    def table(self, feed: str) -> DataFrame:
        """The loaded rows of one feed over all committed runs, in stored-table columns."""
        return self._read(feed, stored_schema(feed))

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA)

    def file_report(self) -> DataFrame:
        """Data lines, loaded and rejected lines per file, over all runs that brought a part of it."""
        parts = self._read("summary", SUMMARY_SCHEMA)
        return parts.groupBy("feed", "file_name").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("data_lines", "loaded", "rejected")]
        )
