"""A stream that hands out numbered pieces of a table, one after the other.

The stream carries only the numbers; whoever handles a micro-batch reads the rows with those numbers from the
table, with all that Spark's own readers push down.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Worker processes need only pyspark and the standard library; ship the source by value so they do not need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Numbers(DataSourceStreamReader):
    """Offsets are the numbers themselves: ``{"last": n}`` means that all up to n are handed out."""

    def __init__(self, waiting: list[int], at_once: int):
        self.waiting, self.at_once, self.last = waiting, at_once, None

    def initialOffset(self) -> dict:
        return {"last": None}

    def latestOffset(self) -> dict:
        due = [n for n in self.waiting if self.last is None or n > self.last][:self.at_once]
        self.last = due[-1] if due else self.last
        return {"last": self.last}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # Also called for a micro-batch that an earlier run planned but did not finish.
        if end["last"] is not None:
            self.last = end["last"] if self.last is None else max(self.last, end["last"])
        return [InputPartition([n for n in self.waiting if (start["last"] is None or n > start["last"])
                                and end["last"] is not None and n <= end["last"]])]

    def read(self, partition: InputPartition):
        yield from ((n,) for n in partition.value)

    def commit(self, end: dict) -> None:
        """Nothing to release: the table keeps its rows."""


class NumberedPieces(DataSource):
    """Options: ``waiting``, the numbers not yet finished as a JSON list; ``at_once``, how many make a micro-batch."""

    @classmethod
    def name(cls) -> str:
        return "numbered_pieces"

    def schema(self) -> str:
        return "number bigint"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Numbers(sorted(json.loads(self.options["waiting"])), int(self.options.get("at_once", 1)))


def numbered_pieces(spark: SparkSession, waiting: list[int], at_once: int = 1) -> DataFrame:
    """A stream of the numbers in ``waiting``, ascending, ``at_once`` to a micro-batch."""
    spark.dataSource.register(NumberedPieces)
    return spark.readStream.format("numbered_pieces").options(waiting=json.dumps(waiting), at_once=at_once).load()
