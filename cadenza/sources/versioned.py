"""Tables whose partitions can be replaced or dropped while others read them.

Data lies in ``<root>/data/table_version=<n>-<id>/<by>=<value>``. A manifest for each
version, ``<root>/manifests/<n>``, names the folders that are live in it, so
readers see either the old or the new version, also if a run stops midway. No
file is changed or deleted; ``unused_folders`` lists what the owner may remove.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class VersionConflict(RuntimeError):
    """Another writer has published the next version first."""


class VersionedTable:
    """A table under ``root`` with the columns ``schema``, partitioned by the integer column ``by``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str, by: str):
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark, self.root, self.by = spark, root, by
        self.schema = schema if by in schema.names else T.StructType([*schema, T.StructField(by, T.IntegerType())])
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """The published versions in ascending order."""
        folder = self._path(os.path.join(self.root, "manifests"))
        if not self._fs.exists(folder):
            return []
        return sorted(int(f.getPath().getName()) for f in self._fs.listStatus(folder) if f.getPath().getName().isdigit())

    def _manifest(self, version: int | None = None) -> dict:
        if version is None:
            version = max(self.versions(), default=0)
        if not version:
            return {"mark": None, "folders": {}}
        stream = self._fs.open(self._path(os.path.join(self.root, "manifests", f"{version:012d}")))
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def mark(self) -> str | None:
        """What the writer of the latest version marked it with, such as the batch that it has taken in."""
        return self._manifest()["mark"]

    def folders(self, version: int | None = None) -> dict[int, list[str]]:
        """The live folders of every partition value; none before the first version."""
        return {int(value): names for value, names in self._manifest(version)["folders"].items()}

    def read(self, values: Iterable[int] | None = None, version: int | None = None) -> DataFrame:
        """The live rows, of the partitions ``values`` only if given; no other folder is listed."""
        live = self.folders(version)
        chosen = live if values is None else [v for v in values if v in live]
        paths = [os.path.join(self.root, "data", name) for value in chosen for name in live[value]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", os.path.join(self.root, "data"))
        return reader.parquet(*paths).select(*self.schema.names)

    def replace(self, values: Iterable[int], rows: DataFrame | None = None, mark: str | None = None) -> None:
        """Publish a version in which ``rows`` are all that the partitions ``values`` hold.

        Without rows the partitions are dropped. Every row must belong to one of
        ``values``.
        """
        self._publish(set(values), rows, mark)

    def append(self, rows: DataFrame) -> None:
        """Publish a version with ``rows`` beside what there is."""
        self._publish(set(), rows)

    def _publish(self, replaced: set[int], rows: DataFrame | None, mark: str | None = None) -> None:
        before = max(self.versions(), default=0)
        live = {value: names for value, names in self.folders(before).items() if value not in replaced}
        if rows is not None:
            # Two writers of one version have folders of their own; the manifest decides which counts.
            name = f"table_version={before + 1}-{self.spark._jvm.java.util.UUID.randomUUID().toString()[:8]}"
            folder = os.path.join(self.root, "data", name)
            rows.select(*self.schema.names).write.partitionBy(self.by).parquet(folder)
            for status in self._fs.listStatus(self._path(folder)):
                part = status.getPath().getName()
                if part.startswith(f"{self.by}="):
                    live.setdefault(int(part.split("=")[1]), []).append(f"{name}/{part}")
        self._write_manifest(before + 1, json.dumps({"mark": mark, "folders": dict(sorted(live.items()))}))

    def _write_manifest(self, version: int, text: str) -> None:
        """Write the manifest beside its place and rename it, which fails if the version exists."""
        folder = os.path.join(self.root, "manifests")
        draft = self._path(os.path.join(folder, f"draft-{self.spark._jvm.java.util.UUID.randomUUID().toString()}"))
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        jvm = self.spark._jvm
        options = self.spark._sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.NONE
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self.spark._jsc.hadoopConfiguration())
        try:
            files.rename(draft, self._path(os.path.join(folder, f"{version:012d}")), options)
        except Exception as error:
            self._fs.delete(draft, False)
            raise VersionConflict(f"version {version} of {self.root} exists; run again") from error

    def unused_folders(self, keep: int = 1) -> list[str]:
        """Folders that none of the latest ``keep`` versions names, for the owner to remove."""
        live = {name for version in self.versions()[-keep:] for names in self.folders(version).values() for name in names}
        data = self._path(os.path.join(self.root, "data"))
        if not self._fs.exists(data):
            return []
        found = [f"{v.getPath().getName()}/{p.getPath().getName()}" for v in self._fs.listStatus(data)
                 for p in self._fs.listStatus(v.getPath()) if p.isDirectory()]
        return sorted(os.path.join(self.root, "data", name) for name in found if name not in live)


class KeyedTable:
    """A table that holds one row for each ``key``; rows are spread over hash buckets.

    A merge reads and rewrites only the buckets that its keys fall into. The
    number of buckets belongs to the table and stays the same for all its runs.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, *key: str, buckets: int = 64):
        self.key, self.buckets, self.columns = list(key), buckets, schema.names
        self.table = VersionedTable(spark, root, schema, "bucket")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def merge(self, rows: DataFrame) -> None:
        """Insert new keys and replace the rows of known ones. Of rows with an equal key one is taken."""
        new = rows.dropDuplicates(self.key).withColumn("bucket", self._bucket())
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        if touched:
            same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.key]
            kept = self.table.read(touched).alias("old").join(new.select(*self.key).alias("new"), same, "left_anti")
            self.table.replace(touched, kept.unionByName(new))

    def read(self) -> DataFrame:
        return self.table.read().select(*self.columns)
