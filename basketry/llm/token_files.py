"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

A token directory contains two tables. Both are written by Spark, so any Spark-supported storage
works and a failed task leaves no partial output.

- `segments/` has one row per few hundred kilobytes of whole documents: the encoded `blocks`
  (see `pfor`), the `block_starts` index, the documents' `doc_ids` and `lengths`, the `shard` that
  wrote the row, and the `offset` and count (`n_tokens`) of its token ids within that shard.
- `shards/` has each shard's global offset in the stream, `shard_start`. It is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketry.llm.documents import select_id_and_text
from basketry.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from basketry.llm.texts import iter_text_slices
from basketry.llm.tokenizing import BroadcastTokenizer
from basketry.operators.joins import broadcast_stored_if_small
from basketry.sources import files
from basketry.sources.tables import read_table

SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "block_starts": pa.list_(pa.int32()),
        "blocks": pa.binary(),
    }
)
# The blocks are already compressed, and small row groups limit reader and writer buffer sizes.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 23),
    "parquet.page.size.row.check.min": "4",
}


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort by doc_id; duplicate ids and even identical rows may span partitions."""
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = select_id_and_text(docs).withColumn("origin", F.spark_partition_id())
    return (
        texts.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )


def write_tokens(
    docs: DataFrame, path: str, tokenizer: BroadcastTokenizer, percentile: float = 90
) -> None:
    """Tokenize all texts and write the token ids to the new directory `path`, ordered by doc_id.

    Each block's bit width fits `percentile` percent of its ids. Every row is a separate document,
    including duplicates. Null doc_ids sort first, and ties are broken by a hash of the text. A null
    or empty text produces only the end token. At most spark.sql.shuffle.partitions shards are written.
    """
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, not {percentile}"
        )
    spark = docs.sparkSession
    files.require_paths_absent(spark, path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start_row, texts in iter_text_slices(batch["text"]):
                ids, lengths = tokenizer.encode(texts)
                blocks, block_starts = encode_blocks(ids, percentile)
                doc_ids = batch["doc_id"].slice(start_row, len(texts)).to_pylist()
                row = (
                    shard,
                    offset,
                    len(ids),
                    doc_ids,
                    lengths,
                    block_starts.tolist(),
                    blocks,
                )
                yield pa.record_batch([[value] for value in row], schema=SEGMENT_SCHEMA)
                offset += len(ids)

    segments = _range_partition_by_id(docs).mapInArrow(
        encode_partition, from_arrow_schema(SEGMENT_SCHEMA)
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")
    written_segments = spark.read.schema(segments.schema).parquet(f"{path}/segments")
    shard_sizes = written_segments.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments and add each one's global stream offset as `start`."""
    shards = read_table(spark, f"{path}/shards", what="finished token folder")
    segments = spark.read.parquet(f"{path}/segments").join(
        broadcast_stored_if_small(shards), "shard"
    )
    return segments.withColumn("start", F.col("shard_start") + F.col("offset"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _decode_segment(segment: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    """Return the segment's token ids in [start, stop), decoding only the blocks that contain them."""
    block_starts = segment["block_starts"].values.to_numpy()[
        start // BLOCK_SIZE : -(-stop // BLOCK_SIZE)
    ]
    return decode_blocks(segment["blocks"].as_buffer(), block_starts)[
        start % BLOCK_SIZE :
    ][: stop - start]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: doc_id, `start` (its offset in the stream), n_tokens and `ids`.

    `ids` is a binary value of little-endian uint32 token ids, the format that trainers load.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _rows(batches):
            lengths = segment["lengths"].values.to_numpy()
            ends = np.cumsum(lengths)
            ids_per_doc = np.split(_decode_segment(segment, 0, ends[-1]), ends[:-1])
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + ends - lengths,
                    "n_tokens": lengths,
                    "ids": [ids.tobytes() for ids in ids_per_doc],
                }
            )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_segments(spark, path).mapInArrow(decode_documents, schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token range [start, stop) as (start, ids) chunks, ignoring document boundaries."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _rows(batches):
            segment_start = segment["start"].as_py()
            n_tokens = segment["n_tokens"].as_py()
            local_start = max(start - segment_start, 0)
            ids = _decode_segment(
                segment, local_start, min(stop - segment_start, n_tokens)
            )
            yield pa.record_batch(
                {"start": [segment_start + local_start], "ids": [ids.tobytes()]}
            )

    overlap_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    overlapping = _read_segments(spark, path).where(
        F.greatest("start", F.lit(start)) < overlap_end
    )
    return overlapping.mapInArrow(decode_range, "start long, ids binary")
