"""Tables that outlive a run, written together and read by name."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.storage import path_exists

VERSIONS = "version long, name string, folder string, format string"


class TableStore:
    """The tables of one folder, named ``layer.table``.

    ``publish`` writes every table to a new folder and then names all of them in
    one file, so readers see all the new versions or none, whenever a run stops.
    A new version replaces rows and schema; earlier ones stay in their folders.

    The names also stand in Spark's catalog, as views of the current versions:
    ``spark.table("gold.match_summary")`` and SQL read them, with ``prefix`` before the layer if one is
    given. Opening the store in another session puts them there again.
    ``fmt`` is the storage format of what is published; it has to keep column types (Parquet, ORC, Delta, Avro).
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", prefix: str = ""):
        self.spark, self.root, self.fmt, self.prefix = spark, root.rstrip("/"), fmt, prefix
        self._name_in_catalog(self._current().collect())

    def _versions(self) -> DataFrame:
        path = f"{self.root}/versions"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], VERSIONS)
        return self.spark.read.schema(VERSIONS).json(path)

    def _current(self, before: int | None = None) -> DataFrame:
        """Each table's latest version, or its latest one before the version ``before``."""
        known = self._versions() if before is None else self._versions().where(F.col("version") < before)
        return known.groupBy("name").agg(F.max(F.struct("version", "folder", "format")).alias("v")).select("name", "v.*")

    def _name_in_catalog(self, rows: list) -> None:
        for layer in sorted({row["name"].split(".")[0] for row in rows}):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{layer}` LOCATION '{self.root}/{layer}'")
        for row in rows:
            layer, table = row["name"].split(".")
            source = f"{row['format']}.`{self.root}/{row['folder']}`"
            self.spark.sql(f"CREATE OR REPLACE VIEW `{self.prefix}{layer}`.`{table}` AS SELECT * FROM {source}")

    def publish(self, tables: dict[str, DataFrame], parallel: int = 4) -> int:
        """Write ``tables`` as concurrent jobs, then make them the current versions together; returns the version number."""
        version = (self._versions().agg(F.max("version")).first()[0] or 0) + 1
        folders = {name: f"{name.replace('.', '/')}/{version}-{uuid.uuid4().hex[:8]}" for name in tables}
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            list(pool.map(lambda name: tables[name].write.format(self.fmt).save(f"{self.root}/{folders[name]}"), tables))
        rows = [(version, name, folder, self.fmt) for name, folder in folders.items()]
        named = self.spark.createDataFrame(rows, VERSIONS)
        named.coalesce(1).write.mode("append").json(f"{self.root}/versions")
        self._name_in_catalog(named.collect())
        return version

    def read(self, name: str) -> DataFrame:
        """The current version of a table."""
        layer, table = name.split(".")
        return self.spark.table(f"`{self.prefix}{layer}`.`{table}`")

    def has(self, name: str) -> bool:
        return not self._current().where(F.col("name") == name).isEmpty()

    def read_before(self, name: str, version: int) -> DataFrame | None:
        """A table as it was before a version was published; None if it was not there yet."""
        found = self._current(before=version).where(F.col("name") == name).first()
        return found and self.spark.read.format(found["format"]).load(f"{self.root}/{found['folder']}")
