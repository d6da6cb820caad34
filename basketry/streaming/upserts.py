"""Read file streams and merge each micro-batch into a table exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketry.operators.joins import broadcast_if_small, max_group_rows
from basketry.sources.files import require_path
from basketry.sources.scratch import scratch_scope
from basketry.sources.tables import VersionedTable

COMPACT_EVERY = 16

# Takes the union of existing and new rows, in the stream's schema, and returns the rows to write.
MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory for Parquet files, and the checkpoint that tracks processed files.

    Without a trigger `interval` such as "1 minute", a query processes all available files and stops.

    By default files effectively never expire, so the query tracks every file name. With a
    `max_file_age` such as "30d", files that much older than the newest file are no longer
    tracked, and are ignored if they arrive late. The rows' event dates are never considered.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    files_per_batch: int = 1000
    interval: str | None = None
    max_file_age: str = "36500d"

    def read(self, schema: str) -> DataFrame:
        require_path(self.spark, self.folder, "arrival folder")
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.option("maxFileAge", self.max_file_age).parquet(self.folder)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def fold(
        self, stream_df: DataFrame, table: VersionedTable, merge_fn: MergeFunction
    ) -> StreamingQuery:
        """Start merging `stream_df` into `table`, overwriting the partitions each batch affects."""

        def merge_batch(
            batch_df: DataFrame, batch_id: int
        ) -> tuple[DataFrame, list[int]]:
            affected_partitions = [
                row[0]
                for row in batch_df.select(table.partition_by).distinct().collect()
            ]
            if batch_id > 0:
                batch_df = batch_df.unionByName(
                    table.read(affected_partitions).select(*batch_df.columns)
                )
            return (
                merge_fn(batch_df).hint("rebalance", table.partition_by),
                affected_partitions,
            )

        return self._each_batch_once(stream_df, table, merge_batch)

    def upsert(
        self,
        stream_df: DataFrame,
        table_path: str,
        keys: Sequence[str],
        merge_fn: MergeFunction,
        compact_every: int = COMPACT_EVERY,
    ) -> StreamingQuery:
        """Start upserting `stream_df` into a merge-on-read table keyed by `keys`.

        Each batch writes rows only for the keys it contains, and `read_current_rows` resolves each
        key to the latest batch that wrote it. The table is compacted every `compact_every` batches.
        """
        table = VersionedTable(self.spark, table_path, "batch")

        def merge_batch(
            batch_df: DataFrame, batch_id: int
        ) -> tuple[DataFrame, list[int] | None]:
            if batch_id == 0:
                return merge_fn(batch_df).withColumn("batch", F.lit(0)), None
            changed_keys_df = broadcast_if_small(
                batch_df.groupBy(*keys).agg(F.count("*").alias("_rows"))
            )
            existing_df = _latest(
                table.read().join(changed_keys_df, list(keys), "left_semi"), keys
            )
            combined_df = batch_df.unionByName(existing_df.select(*batch_df.columns))
            if changed_keys_df.filter(
                F.col("_rows") > max_group_rows(self.spark)
            ).isEmpty():
                # With no skewed keys, every step of `merge_fn` can reuse a single shuffle.
                combined_df = combined_df.repartition(*keys)
            merged_df = merge_fn(combined_df)
            replaced_partitions = [batch_id]
            if batch_id % compact_every == 0:
                unchanged_df = _latest(
                    table.read().join(changed_keys_df, list(keys), "left_anti"), keys
                )
                merged_df = merged_df.unionByName(unchanged_df)
                replaced_partitions = None
            return merged_df.withColumn("batch", F.lit(batch_id)), replaced_partitions

        return self._each_batch_once(stream_df, table, merge_batch)

    def _each_batch_once(
        self,
        stream_df: DataFrame,
        table: VersionedTable,
        merge_batch: Callable[[DataFrame, int], tuple],
    ) -> StreamingQuery:
        """Idempotently write the rows and partitions that `merge_batch` returns for each batch.

        The table records the last committed batch ID, so a batch replayed after a crash is skipped.
        """

        @scratch_scope()
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_commit = table.origin() or {"checkpoint": self.checkpoint, "batch": -1}
            if last_commit["checkpoint"] != self.checkpoint or batch_id - last_commit[
                "batch"
            ] not in (0, 1):
                raise RuntimeError(
                    f"the table at {table.path} does not belong to this checkpoint"
                )
            if batch_id > last_commit["batch"]:
                table.write(
                    *merge_batch(batch_df, batch_id),
                    checkpoint=self.checkpoint,
                    batch=batch_id,
                )

        return self.start(stream_df.writeStream.foreachBatch(write_batch))


def _latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from its latest batch, in one shuffle that later steps can reuse."""
    batch_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("batch")))
    ranked_df = df.dropna(subset=list(keys)).withColumn("_age", batch_rank)
    return ranked_df.filter(F.col("_age") == 1).drop("_age", "batch")


def read_current_rows(
    spark: SparkSession, table_path: str, keys: Sequence[str]
) -> DataFrame:
    """Read a table written by `FileStreamSource.upsert`, as of the last committed batch."""
    return _latest(VersionedTable(spark, table_path).read(), keys)
