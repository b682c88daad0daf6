"""Ingest decisions per reference file, kept as the keyed state of a stream."""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

# Worker processes need only pyspark; ship the processor by value so they do not need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS = ("dataset_key", "file_name")
DECISION_FIELDS = ("event_id bigint, outcome string, dataset_key string, file_name string, bronze_key string, "
                   "checksum string, event_time timestamp")
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class LastAccepted(StatefulProcessor):
    """Holds the checksum that a file has as done, and calls an arrival with the same one a duplicate."""

    def init(self, handle) -> None:
        self.done = handle.getValueState("done", "checksum string")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.done.update((initialState.checksum,))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        done = self.done.get()[0] if self.done.exists() else None
        for r in sorted(rows, key=lambda r: (r.event_time, r.event_id)):
            yield Row(event_id=r.event_id, outcome="duplicate" if r.checksum == done else "promoted", dataset_key=r.dataset_key,
                      file_name=r.file_name, bronze_key=r.bronze_key, checksum=r.checksum, event_time=r.event_time)
            done = r.checksum
        self.done.update((done,))

    def close(self) -> None:
        """Nothing is held open."""


def decide(arrivals: DataFrame, done: DataFrame) -> DataFrame:
    """Whether each of the streamed ``arrivals`` is promoted or a duplicate; ``done`` has the checksums known at the start.

    ``arrivals`` have the columns of a decision but for ``outcome``. Within a micro-batch they count in order
    of time, then of id; micro-batches count in order of arrival.
    """
    known = done.groupBy(*KEYS).agg(F.first("checksum").alias("checksum")).groupBy(*KEYS)
    return arrivals.groupBy(*KEYS).transformWithState(
        LastAccepted(), outputStructType=DECISION_FIELDS, outputMode="Append", timeMode="None", initialState=known)
