"""Append-only tables with a commit log, so interrupted runs never duplicate or lose rows.

A run writes its rows into partitions of its own run id (overwriting that run's partitions
if it is replayed) and then appends one row to the commit log. Readers see only committed
runs. A run id is derived from the run's input, so a replay after a crash reuses it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def run_id_of(keys: DataFrame, column: str) -> int | None:
    """A stable id for a set of input keys (order-free), or None when the set is empty."""
    row = keys.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(F.col(column)) % F.lit(1 << 40)).alias("h")).collect()[0]
    if not row["n"]:
        return None
    return abs(hash((int(row["n"]), int(row["h"])))) % (1 << 53)


class CommittedTables:
    """Named Parquet tables under ``root`` sharing one commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.root}/_commits")
        except AnalysisException:
            return self.spark.createDataFrame([], "run_id bigint")

    def read(self, name: str, schema: str | None = None) -> DataFrame | None:
        """Committed rows of one table (None when nothing was ever written)."""
        try:
            df = self.spark.read.option("mergeSchema", "true").parquet(f"{self.root}/{name}")
        except AnalysisException:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        return df.join(self._commits().distinct(), "run_id", "left_semi").drop("run_id")

    def write(self, name: str, df: DataFrame, run_id: int, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
        """Write (or rewrite, on replay) this run's rows of one table.

        Files are sorted by ``sort_by``, so that readers of few values can pass over the rest by the files' statistics.
        """
        (
            df.withColumn("run_id", F.lit(run_id).cast("bigint"))
            .sortWithinPartitions("run_id", *partition_by, *sort_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id", *partition_by)
            .parquet(f"{self.root}/{name}")
        )

    def commit(self, run_id: int) -> None:
        if not self._commits().filter(F.col("run_id") == run_id).isEmpty():
            return
        self.spark.createDataFrame([(run_id,)], "run_id bigint").write.mode("append").parquet(f"{self.root}/_commits")
