"""Versioned storage for a job's output directory that makes reruns and restarts safe on plain files.

Each run writes its datasets to new `NAME/version=N` directories and then commits a small manifest. Readers
use the latest manifest, so an interrupted run has no visible effect. Existing files are never deleted.
Only one job may write to a directory at a time.
"""

import copy
import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quotelab.sources import files
from quotelab.sources.folders import Folder

MANIFEST_GLOB = "_manifests/*.json"
MANIFEST_PATH_TEMPLATE = "_manifests/{:012d}.json"
START_MARKER_TEMPLATE = "_manifests/{:012d}.started"


@dataclass
class DatasetMetadata:
    """Manifest entry for a single dataset."""

    file_format: str
    schema: dict
    partition_by: list[str]
    versions: list[int]
    key: Sequence[str] = ()
    keys_from: str | None = None
    line_breaks: bool = True


class Store:
    """The datasets in an output directory as of its latest commit.

    `notes` holds small state values that a job persists between runs, such as streaming progress.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        manifest = json.loads(self.folder.read_last(MANIFEST_GLOB) or "{}")
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self.datasets = {
            name: DatasetMetadata(**fields)
            for name, fields in manifest.get("datasets", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self.datasets

    def read(self, name: str, after: int = 0) -> DataFrame:
        """Read the current rows of a dataset, optionally only those written after version `after`."""
        df = self.history(name, after)
        dataset = self.datasets[name]
        if dataset.key and len(dataset.versions) > 1:
            keys_df = (
                self.history(dataset.keys_from, after) if dataset.keys_from else df
            )
            latest_versions = keys_df.groupBy(*dataset.key).agg(
                F.max("version").alias("version")
            )
            df = df.join(
                latest_versions, [*dataset.key, "version"], "left_semi"
            ).selectExpr(*df.columns)
        return df.drop("version")

    def history(self, name: str, after: int = 0) -> DataFrame:
        """Like `read`, but include superseded rows and the `version` that wrote each row."""
        if name not in self:
            raise KeyError(
                f"{self.folder.root} has no dataset {name!r}, only {list(self.datasets)}"
            )
        dataset = self.datasets[name]
        schema = StructType.fromJson(dataset.schema).add("version", "long")
        paths = [
            self._path(name, version) for version in dataset.versions if version > after
        ]
        reader = files.reader(
            self.spark, dataset.file_format, schema, dataset.line_breaks
        )
        df = reader.load(paths, basePath=f"{self.folder.root}/{name}")
        # Spark writes empty strings and nulls to the same default partition directory.
        string_cols = [
            column
            for column in dataset.partition_by
            if schema[column].dataType == StringType()
        ]
        return (df.fillna("", string_cols) if string_cols else df).selectExpr(
            *schema.names
        )

    @contextmanager
    def commit(self) -> Iterator["Draft"]:
        """Write several datasets as one version, which becomes visible when the block exits without error."""
        draft = Draft(self, version=max(self._later_claims(), default=self.version) + 1)
        self.folder.publish(START_MARKER_TEMPLATE.format(draft.version), "")
        yield draft
        if any(
            self.folder.exists(MANIFEST_PATH_TEMPLATE.format(version))
            for version in self._later_claims()
        ):
            raise OSError(
                f"another job has written to {self.folder.root} in the meantime"
            )
        manifest = {
            "version": draft.version,
            "notes": draft.notes,
            "datasets": draft.datasets,
        }
        self.folder.publish(
            MANIFEST_PATH_TEMPLATE.format(draft.version),
            json.dumps(manifest, default=vars),
        )
        self.version, self.notes, self.datasets = (
            draft.version,
            draft.notes,
            draft.datasets,
        )

    def _later_claims(self) -> Iterator[int]:
        """Yield the later versions that have a start marker, whether or not they were committed."""
        version = self.version + 1
        while self.folder.exists(START_MARKER_TEMPLATE.format(version)):
            yield version
            version += 1

    def _path(self, name: str, version: int) -> str:
        return f"{self.folder.root}/{name}/version={version}"


class Draft(Store):
    """An uncommitted version of a store. It reads its own writes; other readers see them only after commit."""

    def __init__(self, store: Store, version: int):
        self.spark = store.spark
        self.folder = store.folder
        self.version = version
        self.notes = copy.deepcopy(store.notes)
        self.datasets = copy.deepcopy(store.datasets)

    def append(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append rows to a dataset, creating it if needed."""
        dataset = self.datasets.setdefault(
            name,
            DatasetMetadata(file_format, {}, list(partition_by), [], line_breaks=False),
        )
        if (dataset.file_format, dataset.partition_by) != (
            file_format,
            list(partition_by),
        ):
            raise ValueError(
                f"{name} is stored as {dataset.file_format} in folders by {dataset.partition_by}"
            )
        string_cols = [
            column
            for column, dtype in df.dtypes
            if dtype == "string" and file_format == "csv"
        ]
        observation = Observation()
        concatenated = F.concat_ws("", *string_cols)
        multiline_count = F.count_if(
            concatenated.contains("\n") | concatenated.contains("\r")
        ).alias("breaks")
        observed_df = df.observe(observation, multiline_count) if string_cols else df
        files.writer(observed_df, file_format).partitionBy(*partition_by).save(
            self._path(name, self.version)
        )
        dataset.line_breaks |= bool(string_cols and observation.get.get("breaks"))
        dataset.schema = df.schema.jsonValue()
        dataset.versions.append(self.version)

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite a dataset with the given rows."""
        self.datasets.pop(name, None)
        self.append(name, df, file_format, partition_by)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        keys_from: str | None = None,
    ) -> None:
        """Upsert rows, replacing all stored rows with the same key and leaving other keys unchanged.

        `keys_from` names another dataset in the same version that lists the keys to replace. This allows
        deleting a key by listing it without writing any rows for it.
        """
        if name in self and self.datasets[name].keys_from != keys_from:
            raise ValueError(
                f"{name} in {self.folder.root} was written by another kind of job"
            )
        self.append(name, df, file_format, partition_by)
        self.datasets[name].key, self.datasets[name].keys_from = list(key), keys_from

    def written(self, name: str) -> DataFrame:
        """Return the rows written to a dataset in this version."""
        return self.history(name, after=self.version - 1).drop("version")


def publish(
    df: DataFrame, output: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite one dataset in an output directory and return the stored rows."""
    with Store(df.sparkSession, output).commit() as draft:
        draft.replace(name, df, file_format)
    return draft.read(name)


def read_dataset(
    spark: SparkSession, path: str, *names: str, schema: str | None = None
) -> DataFrame:
    """Read the first of the named datasets that exists at `path`, falling back to plain Parquet files."""
    store = Store(spark, path)
    for name in names:
        if name in store:
            return store.read(name)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def compact_versions(store: Store, after: int = 0) -> None:
    """Compact all versions newer than `after` into a single version, dropping superseded rows."""
    with store.commit() as draft:
        for name, dataset in draft.datasets.items():
            retained_versions = [
                version for version in dataset.versions if version <= after
            ]
            if len(dataset.versions) - len(retained_versions) > 1:
                dataset.versions = retained_versions
                df = store.read(name, after).hint("rebalance", *dataset.partition_by)
                sort_cols = list(dict.fromkeys([*dataset.partition_by, *dataset.key]))
                df = df.sortWithinPartitions(*sort_cols) if sort_cols else df
                draft.append(name, df, dataset.file_format, dataset.partition_by)
        draft.notes["merged"] = draft.version


def compact(spark: SparkSession, output: str) -> None:
    """Compact each dataset in an output directory into one version, leaving its older versions unreferenced."""
    compact_versions(Store(spark, output))
