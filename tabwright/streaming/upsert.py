"""Streaming upserts into a Parquet table with one current row per key."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabwright.execution import cached
from tabwright.functions.categories import recode
from tabwright.session import set_default
from tabwright.streaming.files import exists, hadoop_path

BUCKET_COLUMN = "bucket"
PART_COLUMN = "part"
CHANGES_PARTITION = "changes"
SNAPSHOT_PARTITIONS = ("snapshot_a", "snapshot_b")
# Estimated minimum cost of reading a change file, in bytes, regardless of its actual size.
FILE_OPEN_COST_BYTES = 1024**2
MIN_FILES_TO_COMPACT = 8

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# RocksDB stores state on executor disks, so state can exceed executor memory.
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table at ``<folder>/table`` that keeps the highest ``version`` per ``key``.

    Rows are hash-partitioned into ``buckets`` partitions on ``bucket_by``, a subset of the key.
    Neither setting may change once the table exists. Each batch appends its changes, and ``read``
    deduplicates by version. A bucket is compacted once its changes reach half its snapshot size.
    """

    folder: str
    key: Sequence[str]
    version: Sequence[str]
    bucket_by: Sequence[str]
    buckets: int = 8

    @property
    def path(self) -> str:
        return f"{self.folder}/table"

    def create(self, spark: SparkSession, schema: StructType) -> None:
        """Create an empty, immediately readable table if it does not already exist."""
        if not exists(spark, self.path):
            empty_df = spark.createDataFrame([], schema).limit(0)
            empty_df.write.parquet(
                f"{self.path}/{BUCKET_COLUMN}=0/{PART_COLUMN}={CHANGES_PARTITION}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(
            spark.read.parquet(self.path).drop(BUCKET_COLUMN, PART_COLUMN)
        )

    def start(
        self,
        changes: DataFrame,
        interval: str | None = None,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Start a streaming upsert, resuming from the checkpoint if one exists.

        The query triggers every ``interval`` (e.g. '1 minute'). Without one, it processes all
        available input and stops. ``enrich`` is applied only to the latest row per key in a batch.
        """
        spark = changes.sparkSession
        self.create(
            spark, enrich(spark.createDataFrame([], changes.schema).limit(0)).schema
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        set_default(spark, STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER)
        return (
            changes.writeStream.foreachBatch(
                lambda df, _: self.merge(enrich(self._latest(df)))
            )
            .outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert one batch. This is idempotent, even when retried after a partial failure.

        Compaction overwrites the older of a bucket's two snapshots before resetting its changes
        partition, so any data being overwritten is also stored in another partition.
        """
        spark = batch.sparkSession
        compaction_targets = self._due_for_compaction(spark)
        needs_compaction = col(BUCKET_COLUMN).isin(list(compaction_targets))
        bucket = pmod(F.hash(*self.bucket_by), lit(self.buckets))
        with cached(batch.withColumn(BUCKET_COLUMN, bucket)) as changes:
            self._write(
                changes.filter(~needs_compaction), lit(CHANGES_PARTITION), "append"
            )
            if compaction_targets:
                existing_df = (
                    spark.read.parquet(self.path)
                    .filter(needs_compaction)
                    .drop(PART_COLUMN)
                )
                self._write(
                    self._latest(existing_df),
                    recode(col(BUCKET_COLUMN), compaction_targets),
                    "overwrite",
                )
                self._write(
                    changes.filter(needs_compaction),
                    lit(CHANGES_PARTITION),
                    "overwrite",
                )

    def _due_for_compaction(self, spark: SparkSession) -> dict[int, str]:
        """Map each bucket with enough uncompacted changes to its older snapshot partition."""
        file_system, pattern = hadoop_path(spark, f"{self.path}/*/*/*.parquet")
        sizes = Counter()
        read_costs = Counter()
        mtimes = Counter()
        for file in file_system.globStatus(pattern):
            bucket, part = (
                name.split("=")[1] for name in str(file.getPath()).split("/")[-3:-1]
            )
            partition = int(bucket), part
            sizes[partition] += file.getLen()
            read_costs[partition] += max(file.getLen(), FILE_OPEN_COST_BYTES)
            mtimes[partition] = max(mtimes[partition], file.getModificationTime())
        compaction_targets = {}
        for bucket in range(self.buckets):
            older, newer = sorted(
                ((bucket, part) for part in SNAPSHOT_PARTITIONS), key=mtimes.__getitem__
            )
            threshold = max(
                sizes[newer] / 2, MIN_FILES_TO_COMPACT * FILE_OPEN_COST_BYTES
            )
            if (
                read_costs[bucket, CHANGES_PARTITION] >= threshold
                and mtimes[bucket, CHANGES_PARTITION] > mtimes[newer]
            ):
                compaction_targets[bucket] = older[1]
        return compaction_targets

    def _write(self, df: DataFrame, part: Column, mode: str) -> None:
        writer = (
            df.hint("rebalance", BUCKET_COLUMN)
            .withColumn(PART_COLUMN, part)
            .write.mode(mode)
        )
        writer = writer.partitionBy(BUCKET_COLUMN, PART_COLUMN).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.columns), struct(*self.version))
        return df.groupBy(*self.key).agg(latest_row.alias("newest")).select("newest.*")
