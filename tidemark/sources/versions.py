"""Tables that a stream keeps current: parts are rewritten, then switched to in one step.

A table is cut into parts.  An update writes new copies of the parts that it changes and
leaves all others alone; a small file then names the folder of every current part.
Readers follow the newest such file, so they see all of an update or nothing, and several
tables can change together.  An update that fails before the switch leaves no trace but
unused folders.  There is one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class VersionedTables:
    """Tables under ``root``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def _path(self, path: str):
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), found

    def _names(self, folder: str) -> list[str]:
        fs, path = self._path(folder)
        return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []

    def _versions(self) -> list[str]:
        return [n for n in self._names(f"{self.root}/versions") if n.endswith(".json") and not n.startswith((".", "_"))]

    def current(self, back: int = 0) -> dict[str, str]:
        """The folder of each part, named ``table/part``, now or ``back`` versions ago."""
        versions = self._versions()
        if len(versions) <= back:
            return {}
        return json.loads(self.spark.read.text(f"{self.root}/versions/{versions[-1 - back]}", wholetext=True).first().value)

    def read(self, table: str, schema: T.StructType | str, parts: Iterable[int] | None = None, state: dict[str, str] | None = None) -> DataFrame:
        """The rows of a table, or of some of its ``parts``; ``state`` is the current one unless given."""
        state = self.current() if state is None else state
        wanted = None if parts is None else {f"{table}/{part}" for part in parts}
        folders = [f for name, f in sorted(state.items()) if name.startswith(f"{table}/") and (wanted is None or name in wanted)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame, part: Column, parts: Iterable[int]) -> dict[str, str | None]:
        """Write new copies of all ``parts``; they count from the next ``switch`` on.  A part without rows ends."""
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        rows = rows.withColumn("_part", part)
        rows.repartitionByRange("_part", *rows.columns[:3]).write.partitionBy("_part").parquet(folder)
        self._written.add(folder)
        held = set(self._names(folder))
        return {f"{table}/{p}": f"{folder}/_part={p}" if f"_part={p}" in held else None for p in parts}

    def switch(self, changes: dict[str, str | None]) -> None:
        """Make the written parts current.  Folders that this object wrote go once the last two versions don't name them."""
        versions, before = self._versions(), self.current()
        state = {name: folder for name, folder in (before | changes).items() if folder}
        number = int(versions[-1].split(".")[0]) + 1 if versions else 0
        fs, draft = self._path(f"{self.root}/versions/_{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(state), "utf-8"))
        out.close()
        target = self._path(f"{self.root}/versions/{number:012d}.json")[1]
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another writer made version {number} of {self.root}")
        named = {f.rsplit("/", 1)[0] for f in [*state.values(), *before.values()]}
        for folder in self._written - named:
            fs.delete(self._path(folder)[1], True)
        self._written &= named


def hash_part(key: str, parts: int) -> Column:
    """The part of a key in a table that hashing deals into ``parts``."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def distinct_parts(rows: DataFrame, part: Column) -> list[int]:
    return [r[0] for r in rows.select(part).distinct().collect()]
