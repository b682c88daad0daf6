"""Packing tokenised documents into training sequences of fixed capacity with minimum bin slack.

Which pieces share a sequence depends only on their lengths, and there are at most ``capacity`` different
lengths. So the corpus is reduced to a count per length, patterns of lengths that fill a sequence are
chosen from these counts, and every piece then finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkedcare.llm.texts import map_texts, saved
from linkedcare.llm.token_pieces import encoder
from linkedcare.sources.tables import read_table

RANK_BITS = 48


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document's ids followed by ``end_id``.

    Only longer documents are cut; all their pieces but the first are full. ``part`` and ``nth`` say in
    which task a piece was made and how many pieces of its length that task had made before.
    """
    def make():
        encode, made = encoder(tokenizer_file, bytes).encode, np.zeros(capacity + 1, np.int64)
        end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()

        def pieces_of(values: list) -> list[dict]:
            ids = b"".join(values) + end
            n, out = len(ids) // 4, []
            first = n if n <= capacity else n % capacity or capacity
            for k, stop in enumerate(range(first, n + 1, capacity)):
                start = stop - (capacity if k else first)
                length = stop - start
                out.append({"piece": k, "start": start, "length": length, "part": part,
                            "ids_crc32": zlib.crc32(ids[4 * start: 4 * stop]), "nth": int(made[length])})
                made[length] += 1
            return out
        kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                                   ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64())]))
        return lambda texts: {"pieces": pa.array([pieces_of(v) for v in encode(texts)], kind)}

    fields = ("pieces array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint, "
              "part: int, nth: bigint>>")
    return map_texts(docs, text_col, [id_col], fields, make).select(id_col, F.inline("pieces"))


def fill_patterns(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns of lengths that together use up ``counts``: (sequences, [(length, copies in each), ...]).

    Each pattern takes the longest length left and the fullest combination of others beside it. Which
    sums can be reached is a bit set; lengths are tried from long to short until the sequence is full. A
    pattern is repeated for as long as the counts allow it.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    patterns = []
    while left:
        longest = max(left)
        room = capacity - longest
        reach, steps = 1, []
        mask = (1 << (room + 1)) - 1
        for length in sorted((x for x in left if x <= room), reverse=True):
            copies, size = min(left[length] - (length == longest), room // length), 1
            while copies > 0 and not reach >> room & 1:
                take = min(size, copies)
                steps.append((reach, length, take))
                reach |= reach << take * length & mask
                copies, size = copies - take, size * 2
            if reach >> room & 1:
                break
        total, used = reach.bit_length() - 1, {longest: 1}
        for before, length, take in reversed(steps):
            if not before >> total & 1:
                total -= take * length
                used[length] = used.get(length, 0) + take
        times = min(left[length] // copies for length, copies in used.items())
        patterns.append((times, sorted(used.items(), reverse=True)))
        for length, copies in used.items():
            left[length] -= times * copies
            if not left[length]:
                del left[length]
    return patterns


def _places(patterns: list) -> np.ndarray:
    """Rows (length and first rank, copies, first sequence, offset), sorted: where each rank goes."""
    rows, ranks, sequence = [], {}, 0
    for times, lengths in patterns:
        offset = 0
        for length, copies in lengths:
            rank = ranks.get(length, 0)
            rows.append(((length << RANK_BITS) + rank, copies, sequence, offset))
            ranks[length] = rank + times * copies
            offset += copies * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` there, without gaps.

    Null and empty texts are packed as the end token alone. Rows with equal or null ids are packed each
    for itself. An empty table gives an empty result. The driver sees one count per length.
    """
    pieces = saved(cut_pieces(docs, tokenizer_file, end_id, capacity, id_col, text_col), "token-pieces")
    made = pieces.groupBy("length", "part").count()
    counts = {r[0]: r[1] for r in made.groupBy("length").agg(F.sum("count")).collect()}
    places = _places(fill_patterns(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = made.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).select(
        id_col, "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))

    def place(batches):
        for b in batches:
            length, rank = (b.column(k).to_numpy() for k in (3, 5))
            row = places[np.searchsorted(places[:, 0], (length << RANK_BITS) + rank, "right") - 1]
            since = rank - (row[:, 0] & (1 << RANK_BITS) - 1)
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:5], pa.array(row[:, 2] + since // row[:, 1]),
                 pa.array(row[:, 3] + since % row[:, 1] * length)], names=[*b.schema.names[:5], "sequence_id", "offset"])

    schema = StructType([*ranked.select(id_col).schema.fields, *StructType.fromDDL(
        "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long").fields])
    return ranked.mapInArrow(place, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` packed into sequences of 1024 byte-level BPE tokens, each text closed by id 2."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), path, 2, 1024)
