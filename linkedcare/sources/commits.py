"""Outputs that count only once they are committed.

Each piece of work writes into folders of its own. A record, written last, names the work, its outputs and its
inputs. What no record names was left by a run that failed: readers never see it, and nobody overwrites it.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Commit:
    """One finished piece of work: its name, when it ended (nanoseconds), its output folders, inputs and notes."""

    key: str
    at: int
    outputs: dict[str, str]
    inputs: list[str]
    notes: dict[str, str]


def _path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, name: str) -> bool:
    fs, path = _path(spark, name)
    return fs.exists(path)


class CommitLog:
    """The records under ``root``. One writer at a time; a later record of the same key replaces the earlier one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def new_folder(self, output: str) -> str:
        """An unused folder for one attempt at an output."""
        return f"{self.root}/data/{output}-{uuid.uuid4().hex[:16]}"

    def write(self, rows: DataFrame, output: str, by: str | None = None) -> str:
        """Write ``rows`` into a new folder, which counts once a record names it; ``by`` names a column with a subfolder per value."""
        folder = self.new_folder(output)
        rows.write.parquet(folder, partitionBy=by)
        return folder

    def commit(self, key: str, outputs: dict[str, str], inputs: list[str] = (), notes: dict[str, str] | None = None) -> None:
        """Record that the work ``key`` is done. The record is one small file, created once and never changed."""
        at = time.time_ns()
        record = {"key": key, "at": at, "outputs": outputs, "inputs": list(inputs), "notes": notes or {}}
        fs, path = _path(self.spark, f"{self.root}/commits/{at}-{uuid.uuid4().hex[:8]}.json")
        out = fs.create(path, False)
        out.write(bytearray(json.dumps(record).encode()))
        out.close()

    def commits(self) -> list[Commit]:
        """The last record of every key, oldest first. A record that was cut off while written doesn't count."""
        if not path_exists(self.spark, f"{self.root}/commits"):
            return []
        kind = "key string, at bigint, outputs map<string,string>, inputs array<string>, notes map<string,string>"
        rows = self.spark.read.schema(kind).json(f"{self.root}/commits").where(
            F.col("key").isNotNull() & F.col("notes").isNotNull()).collect()
        last = {r.key: Commit(*r) for r in sorted(rows, key=lambda r: r.at)}
        return sorted(last.values(), key=lambda c: c.at)

    def read(self, output: str, schema: str | StructType) -> DataFrame:
        """All committed rows of ``output``."""
        folders = [c.outputs[output] for c in self.commits() if output in c.outputs]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)
