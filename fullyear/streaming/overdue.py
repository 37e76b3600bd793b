"""Outlets that are missing from a period some time after its first extract arrived.

The stream is the file listing, as for the monthly fact. Each micro-batch
stores which outlets its files hold, a partition per file, and writes the report
anew: for every period whose deadline has passed, the outlets known by then
that had no line in it, and when they came in after all. A repeated micro-batch
writes the same partitions again, so stops and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fullyear.config import DEFAULT, EstimateConfig
from fullyear.operators.manifest import lines_of, selected_files
from fullyear.operators.sizing import broadcast_if_small
from fullyear.sources.store import TableStore
from fullyear.sources.tables import ExtractTables

#: Time after a period's first file by which every outlet should have delivered.
GRACE_DAYS = 14
REPORT_COLUMNS = ("year", "month", "outlet_id", "deadline", "arrived_at")
SEEN_SCHEMA = "outlet_id bigint, year string, month int, delivered_at timestamp, file string"


def overdue_outlets(
    seen: DataFrame, latest: DataFrame, cfg: EstimateConfig = DEFAULT, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Outlets overdue in each period whose deadline lies before ``latest`` (one row, ``latest``).

    ``seen`` has a row for each selected file and outlet in it (year, month,
    delivered_at, outlet_id), and one without an outlet for each file. Periods
    after the last month of the year aren't reported.
    """
    deadline = F.min("delivered_at") + F.expr(f"interval {24 * grace_days} hours")
    periods = (
        seen.where(F.col("month") <= cfg.periods)
        .groupBy("year", "month")
        .agg(deadline.alias("deadline"))
        .join(F.broadcast(latest), F.col("deadline") < F.col("latest"))
        .drop("latest")
    )
    # One row per outlet, however many files hold it; periods are few.
    found = seen.where("outlet_id is not null")
    known = found.groupBy("outlet_id").agg(F.min("delivered_at").alias("_known_at"))
    expected = known.join(F.broadcast(periods), F.col("_known_at") <= F.col("deadline")).drop("_known_at")
    delivered = found.groupBy("year", "month", "outlet_id").agg(F.min("delivered_at").alias("arrived_at"))
    return (
        expected.join(delivered, ["year", "month", "outlet_id"], "left")
        .where("arrived_at is null or arrived_at > deadline")
        .select(*REPORT_COLUMNS)
    )


class OverdueReport:
    """The stored report, and what it is made from."""

    def __init__(self, spark: SparkSession, root: str, cfg: EstimateConfig = DEFAULT):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.cfg = cfg

    def take(self, tables: ExtractTables, listing: DataFrame) -> None:
        """Take in newly listed files and write the report anew."""
        listing = listing.persist()
        files = selected_files(listing, self.cfg)
        outlets = lines_of(tables.rows, files, self.cfg).where("outlet_id is not null").select("file_path", "outlet_id").distinct()
        marks = files.select("file_path", F.lit(None).cast("bigint").alias("outlet_id"))
        found = outlets.union(marks).join(broadcast_if_small(files, self.cfg.broadcast_rows), "file_path")
        (
            found.withColumnRenamed("file_path", "file")
            .hint("rebalance", "file")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file")
            .parquet(self.store.path("seen"))
        )
        # Every listed file moves the clock, selected or not.
        clock = listing.select(F.max("delivered_at").alias("latest"))
        clock.write.mode("append").parquet(self.store.path("clock"))
        listing.unpersist()
        seen = self.spark.read.schema(SEEN_SCHEMA).parquet(self.store.path("seen"))
        latest = self.spark.read.schema("latest timestamp").parquet(self.store.path("clock")).agg(F.max("latest").alias("latest"))
        self.store.write(overdue_outlets(seen, latest, self.cfg), "overdue")

    def current(self) -> DataFrame:
        return self.spark.read.parquet(self.store.path("overdue"))


def start_overdue_stream(
    arrivals: DataFrame, tables: ExtractTables, report: OverdueReport, checkpoint_dir: str
) -> StreamingQuery:
    """Keep ``report`` current while files are announced; stops once all announced files are taken in."""
    return (
        arrivals.writeStream.foreachBatch(lambda batch, _: report.take(tables, batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
