"""Read and write Parquet tables between stages, without ever deleting or overwriting files."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.sources import files
from basketry.validation import require_columns


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `frame` to `path`, which must not exist, and read it back."""
    frame.write.partitionBy(*partition_by).parquet(path)
    quoted_columns = [f"`{name.replace('`', '``')}`" for name in frame.columns]
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*quoted_columns)
    )


def read_table(
    spark: SparkSession,
    path: str,
    required_columns: Iterable[str] = (),
    what: str = "table",
) -> DataFrame:
    """Read the Parquet table at `path` and validate that it has `required_columns`."""
    files.require_path(spark, path, what)
    df = spark.read.parquet(path)
    require_columns(df, required_columns, f"{what} at {path}")
    return df


@dataclass(frozen=True)
class VersionedTable:
    """A table that supports crash-safe full and partition-level overwrites.

    Each write goes to a new `version=N` directory and is committed by writing a manifest there
    that lists the table's current directories. An interrupted write therefore has no effect,
    and a write may read from the version it replaces. `partition_by` must name a non-null
    integer column.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None

    def exists(self) -> bool:
        return self._manifest() is not None

    def origin(self) -> dict:
        """Return the provenance metadata recorded by the latest commit."""
        return (self._manifest() or {}).get("origin", {})

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, scanning only `partitions` if specified."""
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        dir_versions = manifest["folders"]
        selected_dirs = (
            dir_versions if partitions is None else self._folder_names(partitions)
        )
        paths = [
            f"{self.path}/{dir_versions[name]}/{name}"
            for name in selected_dirs
            if name in dir_versions
        ]
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def write(
        self,
        frame: DataFrame,
        partitions: Iterable[int] | None = None,
        **origin: object,
    ) -> None:
        """Overwrite the table, or only `partitions`, including any that have no rows in `frame`."""
        version = f"version={max(self._versions(), default=0) + 1}"
        version_path = f"{self.path}/{version}"
        frame.write.parquet(version_path, partitionBy=self.partition_by)
        dir_versions = {}
        if partitions is not None:
            replaced_dirs = self._folder_names(partitions)
            current_versions = (self._manifest() or {}).get("folders", {})
            dir_versions = {
                name: dir_version
                for name, dir_version in current_versions.items()
                if name not in replaced_dirs
            }
        written_dirs = [""]
        if self.partition_by:
            written_dirs = files.list_child_names(
                self.spark, version_path, f"{self.partition_by}=*"
            )
        dir_versions.update(dict.fromkeys(written_dirs, version))
        manifest = {
            "schema": frame.schema.jsonValue(),
            "folders": dir_versions,
            "origin": origin,
        }
        files.write_json(self.spark, f"{version_path}/_manifest.json", manifest)

    def superseded(self) -> list[str]:
        """List old version directories that are no longer referenced, for a retention job to delete."""
        latest_version = self._latest_version()
        if latest_version is None:
            return []
        referenced_versions = set(self._manifest()["folders"].values())
        older_versions = [
            f"version={version}"
            for version in sorted(self._versions())
            if version < latest_version
        ]
        return [
            f"{self.path}/{name}"
            for name in older_versions
            if name not in referenced_versions
        ]

    def _folder_names(self, partitions: Iterable[int]) -> list[str]:
        return [f"{self.partition_by}={value}" for value in sorted(set(partitions))]

    def _versions(self) -> list[int]:
        names = files.list_child_names(self.spark, self.path, "version=*")
        return [int(name.removeprefix("version=")) for name in names]

    def _latest_version(self) -> int | None:
        for version in sorted(self._versions(), reverse=True):
            if files.exists(
                self.spark, f"{self.path}/version={version}/_manifest.json"
            ):
                return version
        return None

    def _manifest(self) -> dict | None:
        version = self._latest_version()
        if version is None:
            return None
        return files.read_json(
            self.spark, f"{self.path}/version={version}/_manifest.json"
        )
