"""Manifest of a dataset as a hash tree: every row can prove that it is part of the dataset, unchanged.

Each row becomes a digest, its leaf. The leaves of a group stand in order; every 16 neighbours become the
digest of their digests, and so on up to one digest for the group. The groups' digests likewise become one
digest for the dataset. A row's proof is what stands left and right of it on each level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkedcare.llm.texts import saved
from linkedcare.sources.tables import read_table

#: Nodes that become one on the next level, levels that one row of a tree table spans, and the leaves of such a row.
FANOUT, LEVELS = 16, 3
BLOCK = FANOUT ** LEVELS
DIGEST_CHARS = 64


def row_digest(*fields: Column) -> Column:
    """SHA-256 of ``fields``, each as its length in UTF-8 bytes, a colon and its text; ``-`` stands for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The digest of the whole dataset that follows from a leaf and its proof."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` among the rows of the same ``tree`` (from 0, by ``order``) and ``size``, their number.

    Rows are sorted over all partitions, so a large tree spans many of them; only the number of rows
    per partition and tree is summed up centrally.
    """
    rows = saved(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                 .withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("at", 33).alias("part")
    runs = rows.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("size"))
    return (rows.withColumn("part", part).join(runs, ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per 4096 neighbours of a tree, holding the levels over them as nested structs, and their digest.

    The place of a node in digits of base 16 says which nodes belong together: grouping by all digits but
    the last gives the next level, and so on. All groupings share one shuffle by tree and block.
    """
    digits = [f"d{k}" for k in range(LEVELS)]
    rows = nodes.select("tree", F.floor(F.col("place") / BLOCK).cast("long").alias("block"), "size",
                        *[F.shiftright("place", 4 * k).bitwiseAND(FANOUT - 1).cast("int").alias(d) for k, d in enumerate(digits)],
                        "digest", F.col("row").alias("below")).repartition("tree", "block")
    for k, digit in enumerate(digits):
        rows = rows.groupBy("tree", "block", "size", *digits[k + 1:]).agg(
            F.sort_array(F.collect_list(F.struct(digit, "digest", "below"))).alias("below"))
        together = F.sha2(F.array_join(F.col("below.digest"), ""), 256)
        rows = rows.withColumn("digest", F.when(F.col("size") > FANOUT ** k, together).otherwise(F.col("below")[0]["digest"]))
    return rows


def _with_steps(run: Column, above: Column, make) -> Column:
    """``make(node, path)`` for each node of ``run``: its path is what stands beside it, then ``above``."""
    def one(node: Column, k: Column) -> Column:
        digests = F.array_join(run["digest"], "")
        step = F.struct(F.substring(digests, F.lit(1), k * DIGEST_CHARS).alias("left"),
                        F.substring(digests, (k + 1) * DIGEST_CHARS + 1, F.lit(FANOUT * DIGEST_CHARS)).alias("right"))
        return make(node, F.concat(F.array(step), above))
    return F.transform(run, one)


def _opened(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes that ``blocks`` hold, each with its path to the top; ``above`` has the path of every block."""
    joined = blocks.join(above, ["tree", "block"])
    levels = sum((F.col("size") > FANOUT ** k).cast("int") for k in range(LEVELS))

    def leaf(node: Column, path: Column) -> Column:
        return F.struct(node["below"].alias("row"), node["digest"].alias("digest"), path.alias("path"))

    none = F.array().cast("array<struct<left:string,right:string>>")
    nodes = F.flatten(_with_steps(F.col("below"), none, lambda a, high: F.flatten(
        _with_steps(a["below"], high, lambda b, middle: _with_steps(b["below"], middle, leaf)))))
    return (joined.withColumn("node", F.explode(nodes))
            .select("tree", "subroot", "root", "node.row", "node.digest",
                    F.concat(F.slice("node.path", F.lit(1), levels), F.col("path")).alias("path")))


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks, lowest first; the last has one block per tree."""
    tables = []
    while True:
        tables.append(saved(_blocks(nodes), "manifest-tree"))
        if tables[-1].where(F.col("size") > BLOCK).isEmpty():
            return tables
        nodes = tables[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).cast("long").alias("size"),
                                  "digest", F.struct("block").alias("row"))


def _descended(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes of ``tables`` with their paths; ``above`` has tree, path, subroot and root."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(tables[1:]):
        above = _opened(blocks, above).select("tree", F.col("row.block").alias("block"), "path", "subroot", "root")
    return _opened(tables[0], above)


def prove(rows: DataFrame, leaf: str, group: str, order: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``rows``, and ``leaf``, ``subroot`` (of the group), ``root`` and ``path`` of every row.

    ``leaf`` names a column of digests. Rows of a group stand by ``order`` (nulls first), then by digest, and
    groups by name (null first, then by UTF-8 bytes). ``path`` lists, from the leaf to the root, the digests
    ``left`` and ``right`` of the way, each as one text; ``fold`` leads from there to the root. Repeated rows
    are leaves of their own. A group of one row has its leaf as ``subroot``. No rows give no rows. A kept
    column with the name of a new one gives way to it.

    A tree is stored in rows of at most 4096 nodes, within which proofs need no join. Only the paths above
    such a row are joined to it, one for every 4096 nodes.
    """
    keep = [c for c in keep if c.lower() not in ("leaf", "subroot", "root", "path")]
    name = F.when(F.col(group).isNull(), "0").otherwise(F.concat(F.lit("1"), F.col(group).cast("string")))
    leaves = rows.select(name.alias("tree"), F.col(leaf).alias("digest"), F.col(order).alias("by"), F.struct(*keep).alias("row"))
    groups = _grown(_placed(leaves, ["by", "digest"]).drop("by"))
    subroots = groups[-1].select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("name")).alias("row"), F.col("tree").alias("by"))
    whole = _grown(_placed(subroots, ["by"]).drop("by"))
    top = whole[-1].select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("path"),
                           F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    above = _descended(whole, top).select(F.col("row.name").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return _descended(groups, above).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "path")


def document_digest(text: Column) -> Column:
    """Digest of a row of ``documents`` with ``text`` as its text."""
    return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The proof of every row of ``documents``, with one subtree per source."""
    docs = read_table(spark, tables_dir, "documents").withColumn("leaf", document_digest(F.col("text")))
    return prove(docs, "leaf", "source", "doc_id", ["doc_id"])
