"""Shared helpers: run a function over the texts of a table, hash words in bulk, keep intermediate tables."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkedcare.session import fresh_folder

ROWS_AT_ONCE = 256
#: Whether a character is a letter or digit, by code point; the last entry stands for all beyond.
SOLID = np.array([chr(c).isalnum() for c in range(0x3100)] + [True])

#: Odd multipliers; powers of ODD and its inverse mod 2^64 give rolling hashes that numpy computes in bulk.
ODD = 0x9E3779B97F4A7C15
MIX = 0xBF58476D1CE4E5B9


def map_texts(df: DataFrame, text_col: str, keep: list[str], fields: str,
              make: Callable[[], Callable[[list], dict]]) -> DataFrame:
    """Columns ``keep`` of ``df`` and the columns ``fields`` (a DDL string) computed from its texts.

    ``make`` is called once per task and returns a function from a list of texts (some null) to a dict
    of columns. A kept column with the name of a new one gives way to it. Texts are handled whole, a few
    hundred rows at a time.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    keep = [c for c in keep if c.lower() not in taken]
    source = df.select(*[df[c] for c in keep], df[text_col].cast("string").alias("__text"))
    schema = StructType([*source.schema.fields[:-1], *new.fields])
    names = [f.name for f in new]
    kinds = {f.name: f.type for f in to_arrow_schema(new)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                columns = compute(part.column(len(keep)).to_pylist())
                arrays = [*part.columns[:-1], *(columns[n] if isinstance(columns[n], pa.Array) else pa.array(columns[n], kinds[n]) for n in names)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *names])

    return source.mapInArrow(run, schema)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    This cuts the lineage: what follows reads the written rows and survives the loss of executors.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Words:
    """The words of many texts as arrays: 64-bit hashes, places in the joined text, and the text of each.

    Words are runs of characters other than space and \\t to \\r, with A-Z lower-cased. Null texts have none.
    With ``bare``, punctuation at the edges of a word doesn't count for its hash, and runs of nothing else
    are no words; places stay those of the whole run.
    """

    def __init__(self, texts: list, bare: bool = False):
        joined = "\n".join(t or "" for t in texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
        self.starts, self.ends = edge[::2], edge[1::2]
        first, last = self.starts, self.ends
        if bare:
            solid = np.flatnonzero(SOLID[np.minimum(codes, len(SOLID) - 1)])
            low, high = np.searchsorted(solid, self.starts), np.searchsorted(solid, self.ends)
            words = high > low
            self.starts, self.ends = self.starts[words], self.ends[words]
            first, last = solid[low[words]], solid[high[words] - 1] + 1
        lengths = np.array([len(t or "") + 1 for t in texts], np.int64)
        self.text_starts = np.cumsum(lengths) - lengths
        self.text_of = np.searchsorted(self.text_starts, self.starts, "right") - 1
        lower = codes + np.where((codes >= 65) & (codes <= 90), 32, 0).astype(np.uint32)
        powers, inverse = _powers(len(codes) + 1)
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * powers[: len(codes)], out=total[1:])
        self.hashes = mixed((total[last] - total[first]) * inverse[first] + (last - first).astype(np.uint64))
        self.codes = codes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words within one text, and the index of each run's first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = (total * np.uint64(ODD)) ^ mixed(self.hashes[k: k + n] + np.uint64(k))
        first = np.flatnonzero(self.text_of[:n] == self.text_of[size - 1:])
        return mixed(total[first]), first


_POWERS: list = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list:
    """The first ``n`` powers of ODD and of its inverse, mod 2^64; kept for the next call."""
    if len(_POWERS[0]) < n:
        size = max(n, 1 << 16)
        for k, base in enumerate((ODD, pow(ODD, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX)
    return x ^ (x >> np.uint64(29))


def by_value(function: Callable, *args) -> Callable:
    """``function`` bound to arguments that are pickled once, as bytes, into the task closure."""
    blob = pickle.dumps(args)
    return lambda: function(*pickle.loads(blob))
