"""Near-duplicate documents: MinHash signatures joined within a Hamming distance, confirmed on full sets.

A signature has 12 chunks of 5 symbols of 12 bits, a chunk to a long. Two documents whose sets have a
Jaccard similarity s differ in about 60 * (1 - s) symbols. If at most 23 differ, then by the pigeonhole
principle some chunk differs in at most one symbol; so each chunk is entered under its value with each of
its symbols left out in turn, and every pair within distance 23 meets under some key. At a similarity of
0.8 a pair exceeds that distance with a probability below 0.0003.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.llm.components import connected_components
from linkedcare.llm.texts import Words, map_texts, mixed, saved
from linkedcare.sources.tables import read_table

CHUNKS, SYMBOLS, BITS = 12, 5, 12
DISTANCE = 2 * CHUNKS - 1
#: Most members of one key that one task compares with as many others.
BLOCK = 2048
#: Bits of the finer sketch. Two sets of similarity 0.8 differ in 410 of them on average, in over 489 with p = 0.00002.
SKETCH_BITS, SKETCH_DISTANCE = 4096, 489
SYMBOL_MASK = (1 << BITS) - 1
#: Per symbol the highest bit, and all others: tells in one addition which symbols are not zero.
HIGH = sum(1 << BITS * k + BITS - 1 for k in range(SYMBOLS))
LOW = sum((1 << BITS - 1) - 1 << BITS * k for k in range(SYMBOLS))


def _sets(texts: list, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, one after another, and where each text's begin.

    A text with fewer than ``size`` words has one shingle, the sequence of all its words; one without
    words has none.
    """
    words = Words(texts)
    hashes, first = words.shingles(size)
    owner = words.text_of[first]
    count = np.bincount(words.text_of, minlength=len(texts))
    for k in np.flatnonzero((count > 0) & (count < size)):
        own = words.hashes[words.text_of == k]
        value = mixed((own * mixed(np.arange(1, len(own) + 1, dtype=np.uint64))).sum(keepdims=True))
        hashes, owner = np.append(hashes, value), np.append(owner, k)
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _signatures(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Signature longs of each non-empty set: the smallest value of each of 60 hash functions, cut to 12 bits."""
    filled = begins[:-1][np.diff(begins) > 0]
    out = np.zeros((len(filled), CHUNKS), np.uint64)
    seeds = np.random.default_rng(17).integers(1, 1 << 62, (CHUNKS, SYMBOLS), np.uint64) * np.uint64(2) + np.uint64(1)
    for c in range(CHUNKS):
        for s in range(SYMBOLS):
            x = hashes * seeds[c, s]
            least = np.minimum.reduceat(x ^ (x >> np.uint64(32)), filled)
            out[:, c] |= (mixed(least) & np.uint64(SYMBOL_MASK)) << np.uint64(BITS * s)
    return out.view(np.int64)


def _nodes(hashes: np.ndarray, begins: np.ndarray) -> pa.Array:
    """A 64-bit hash of each whole set; null for empty ones."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(0x5DEECE66D)))))
    return pa.array(mixed(total[begins[1:]] - total[begins[:-1]]).view(np.int64), mask=np.diff(begins) == 0)


def describe_sets(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: the id, ``n_shingles``, the ``node`` its set belongs to and its ``signature`` (null if empty)."""
    def compute(texts: list) -> dict:
        hashes, begins = _sets(texts, size)
        counts = np.diff(begins)
        signatures: list = [None] * len(texts)
        if len(hashes):
            for k, row in zip(np.flatnonzero(counts), _signatures(hashes, begins)):
                signatures[k] = row
        return {"n_shingles": counts, "node": _nodes(hashes, begins), "signature": pa.array(signatures, pa.list_(pa.int64()))}

    return map_texts(docs, text_col, [id_col], "n_shingles long, node long, signature array<bigint>", lambda: compute)


def _differing(a: Column, b: Column) -> Column:
    """How many of the symbols in two longs differ."""
    x = a.bitwiseXOR(b)
    return F.bit_count(((x.bitwiseAND(F.lit(LOW)) + F.lit(LOW)).bitwiseOR(x)).bitwiseAND(F.lit(HIGH)))


def _entries(sets: DataFrame) -> DataFrame:
    """Each set under its keys: a chunk, the symbol left out, and the value of the others."""
    left_out = F.array(*[F.struct(F.lit(c).alias("chunk"), F.lit(s).alias("out"), F.col("signature")[c].bitwiseAND(
        F.lit(~(SYMBOL_MASK << BITS * s))).alias("value")) for c in range(CHUNKS) for s in range(SYMBOLS)])
    return sets.select("node", F.explode(left_out).alias("key")).select("node", "key.*")


KEY = ["chunk", "out", "value"]


def _close(least_percent: int) -> Column:
    """Whether the sets of sides l and r can be similar enough by their sizes and signatures."""
    distance = sum((_differing(F.col("l.signature")[c], F.col("r.signature")[c]) for c in range(CHUNKS)), F.lit(0))
    small, large = F.least("l.n_shingles", "r.n_shingles"), F.greatest("l.n_shingles", "r.n_shingles")
    return (small * 100 >= large * least_percent) & (distance <= DISTANCE)


def _close_pairs(run: dict, least_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of pairs in one key's run that lie in different components and can be similar enough.

    A pair is given only under the first key it has in common. Members of two blocks are compared only
    across them.
    """
    signature, sketch = (run[c].view(np.uint64) for c in ("signature", "sketch"))
    size, component, block = run["n_shingles"], run["component"], run["block"]
    across = block.min() != block.max()
    left, right = [], []
    for start in range(0, len(size), 64):
        rows = slice(start, start + 64)
        i, j = np.nonzero((component[rows, None] < component) & ((block[rows, None] != block) if across else True)
                          & (100 * np.minimum(size[rows, None], size) >= least_percent * np.maximum(size[rows, None], size)))
        x = signature[i + start] ^ signature[j]
        differing = np.bitwise_count((((x & np.uint64(LOW)) + np.uint64(LOW)) | x) & np.uint64(HIGH))
        here = differing[:, run["chunk"]]
        fine = np.bitwise_count(sketch[i + start] ^ sketch[j]).sum(axis=1) <= SKETCH_DISTANCE
        good = (fine & (differing.sum(axis=1) <= DISTANCE) & ((differing <= 1).argmax(axis=1) == run["chunk"])
                & ((here == 1) | (run["out"] == 0)))
        left.append(i[good] + start)
        right.append(j[good])
    return np.concatenate(left), np.concatenate(right)


def _meetings(entries: DataFrame, least_percent: int) -> DataFrame:
    """Pairs (a, b) of nodes that meet under a key of ``entries`` and pass ``_close_pairs``.

    Members of a crowded key are dealt into blocks, and every two blocks meet in a group of their own, so
    that no task holds more than two blocks of a key.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = entries.withColumn("block", F.pmod(F.hash("node"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    group = [*KEY, "low", "high"]
    columns = ["node", "component", "n_shingles", "block"]
    dealt = dealt.select(*group, *columns, "signature", "sketch").repartition(*group).sortWithinPartitions(*group)

    def compare(batches):
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            yield from pairs(held, False)
            held = rest_of(held)
        if held is not None:
            yield from pairs(held, True)

    def bounds(batch) -> np.ndarray:
        keys = np.stack([batch.column(k).to_numpy() for k in range(len(group))])
        return np.concatenate(([0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [batch.num_rows]))

    def rest_of(batch):
        return batch.slice(int(bounds(batch)[-2])) if batch.num_rows else None

    def pairs(batch, last: bool):
        edges = bounds(batch) if batch.num_rows else np.zeros(1, int)
        data = {c: batch.column(c).to_numpy() for c in [*columns, "chunk", "out"]}
        for c in ("signature", "sketch"):
            data[c] = batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1)
        found = [[], []]
        for start, end in zip(edges[:-1], edges[1:] if last else edges[1:-1]):
            run = {c: v[start:end] for c, v in data.items()} | {"chunk": data["chunk"][start], "out": data["out"][start]}
            for side, rows in zip(found, _close_pairs(run, least_percent)):
                side.append(run["node"][rows])
        if found[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in found], names=["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def _sketches(hashes: np.ndarray, begins: np.ndarray) -> list:
    """For each set one bit of the smallest value of each of 4096 hash functions, as longs."""
    seeds = np.random.default_rng(23).integers(1, 1 << 62, SKETCH_BITS, np.uint64) * np.uint64(2) + np.uint64(1)
    out = []
    for start, end in zip(begins[:-1], begins[1:]):
        least = np.full(SKETCH_BITS, np.iinfo(np.uint64).max)
        for part in range(start, end, 256):
            x = hashes[part:min(part + 256, end), None] * seeds
            least = np.minimum(least, (x ^ (x >> np.uint64(32))).min(axis=0))
        out.append(np.packbits((mixed(least) & np.uint64(1)).astype(bool)).view(np.int64))
    return out


def _full_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, id_col: str, text_col: str,
               sketch: bool = False) -> DataFrame:
    """(node, shingles, sketch) of the ``wanted`` nodes, from the one document each that stands for them."""
    def shingles(texts: list) -> dict:
        hashes, begins = _sets(texts, size)
        return {"node": _nodes(hashes, begins), "shingles": [hashes[s:e].tobytes() for s, e in zip(begins[:-1], begins[1:])],
                "sketch": _sketches(hashes, begins) if sketch else [[]] * len(texts)}

    wanted = wanted.distinct()
    members = nodes.join(wanted, "node", "left_semi").select("member").distinct()
    found = docs.join(members, docs[id_col].eqNullSafe(members["member"]), "left_semi")
    return saved(map_texts(found, text_col, [], "node long, shingles binary, sketch array<bigint>", lambda: shingles)
                 .join(wanted, "node", "left_semi").dropDuplicates(["node"]), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose full shingle sets are similar enough."""
    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[at] == x).sum())
                keep.append(both * 100 >= least_percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left, right = (sets.select(F.col("node").alias(n), F.col("shingles").alias(f"set_{n}")) for n in "ab")
    return saved(pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, size: int = 5, least_percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_shingles``, ``component_id`` and ``kept`` (the id names its component).

    Two rows are linked if their sets of ``size``-word shingles have a Jaccard similarity of at least
    ``least_percent`` percent; a component is named by its smallest id. Null texts and texts without
    words are linked with nothing. A row with a null id is never kept and names no component. Rows with
    an id in common are judged each by its own text.

    Equal sets are first merged into one node. Nodes are linked with the smallest node under each of
    their keys; only those left in different components meet in pairs, each pair once. So a large group
    of copies costs a few links per member, and no pair is left out.
    """
    rows = saved(describe_sets(docs, size, id_col, text_col), "signatures")
    nodes = saved(rows.where("node is not null").groupBy("node").agg(
        F.min(id_col).alias("member"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "nodes")
    sides = nodes.select("node", "n_shingles", "signature")

    def full_sets(wanted: DataFrame, sketch: bool = False) -> DataFrame:
        return _full_sets(wanted, nodes, docs, size, id_col, text_col, sketch)

    entries = _entries(nodes)
    hubs = entries.groupBy(*KEY).agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("members")).where("members > 1")
    crowded = saved(entries.join(hubs.select("hub", *KEY), KEY), "entries")
    to_hub = crowded.where("node <> hub").select("node", "hub").distinct().alias("p")
    pairs = saved(to_hub.join(sides.alias("l"), F.col("l.node") == F.col("p.node"))
                  .join(sides.alias("r"), F.col("r.node") == F.col("p.hub"))
                  .where(_close(least_percent)).select(F.col("p.node").alias("a"), F.col("p.hub").alias("b")), "pairs")
    links = _confirmed(pairs, full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node"))), least_percent)
    group = connected_components(links)

    apart = crowded.drop("hub").join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_keys = apart.groupBy(*KEY).agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.count(F.lit(1)).alias("members")).where("low <> high")
    apart = saved(apart.join(open_keys.select(*KEY, "members"), KEY), "entries")
    sets = full_sets(apart.select("node"), sketch=True)
    pairs = saved(_meetings(apart.join(sides, "node").join(sets.select("node", "sketch"), "node"), least_percent), "pairs")
    rest = _confirmed(pairs, sets, least_percent)
    group = connected_components(links.unionByName(rest))

    named = nodes.select("node", "member").join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("member").alias("component_id"))
    named = named.join(names, "component").select("node", "component_id")
    out = rows.join(named, "node", "left").select(id_col, "n_shingles", F.when(
        F.col("node").isNull(), F.col(id_col)).otherwise(F.col("component_id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of ``documents`` by 4-word shingles at a similarity of 0.8."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=4)
