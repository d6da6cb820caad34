"""Readers for the shop's input tables, each stored as a Parquet file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketry.session import set_defaults
from basketry.sources import schemas

# Repeated IDs make these tables about 10x larger in memory than in Parquet, and jobs then explode
# rows by week and unit. With Spark's default sizes, a task's hash table would grow to gigabytes.
PARTITION_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


@dataclass(frozen=True)
class ShopDataset:
    """Lazy readers for `<folder>/<table>.parquet`; explicit schemas avoid a footer scan.

    Reading a table applies PARTITION_SIZE_CONF unless the session already sets those options.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        set_defaults(self.spark, PARTITION_SIZE_CONF)
        return self.spark.read.schema(schema).parquet(self.path(table))

    @property
    def purchases(self) -> DataFrame:
        return self._read("purchases", schemas.PURCHASES)

    @property
    def shoppers(self) -> DataFrame:
        return self._read("shoppers", schemas.SHOPPERS)

    @property
    def articles(self) -> DataFrame:
        return self._read("articles", schemas.ARTICLES)

    @property
    def submission_list(self) -> DataFrame:
        return self._read("submission_list", schemas.SUBMISSION_LIST)

    @property
    def article_vectors(self) -> DataFrame:
        return self._read("article_vectors", schemas.ARTICLE_VECTORS)

    @property
    def shopper_vectors(self) -> DataFrame:
        return self._read("shopper_vectors", schemas.SHOPPER_VECTORS)

    @property
    def candidate_feed(self) -> DataFrame:
        return self._read("candidate_feed", schemas.CANDIDATE_FEED)

    @property
    def score_feed(self) -> DataFrame:
        return self._read("score_feed", schemas.SCORE_FEED)
