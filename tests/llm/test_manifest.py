"""Hash-tree proofs against a plain construction of the same tree."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from linkedcare.llm import manifest

ROWS = "doc_id long, source string, text string, root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list]:
    """The top of a tree over ``nodes``, and for each node what stands left and right of its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, at):
            first = place // 16 * 16
            path.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 16])))
        at = [place // 16 for place in at]
        nodes = [digest("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_proofs(rows: list) -> dict:
    groups: dict = {}
    for doc_id, source, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        fields = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, text))
        groups.setdefault(source, []).append((doc_id, digest("".join(fields))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for _, leaf in groups[name]]) for name in names]
    root, above = tree([top for top, _ in trees])
    return {(doc_id, leaf): (top, root, path + up) for name, (top, paths), up in zip(names, trees, above)
            for (doc_id, leaf), path in zip(groups[name], paths)}


def many_rows() -> list:
    draw = random.Random(5)
    return [(k, draw.choice(["big", "big", "big", "é", None]), f"text {k}", "clash") for k in range(9000)]


@pytest.mark.parametrize("rows", [
    many_rows(), [(k, f"s{k}", "one each", "clash") for k in range(300)], [(7, "alone", "x", "clash")],
    [(None, None, None, None), (1, "", "", ""), (2, "", None, None), (3, "", "long " * 50_000, None)]],
    ids=["large group", "many groups", "one row", "nulls"])
def test_proofs_equal_a_plain_tree(spark, rows):
    df = spark.createDataFrame(rows, ROWS).withColumn("leaf", manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "text")]))
    got = manifest.prove(df, "leaf", "source", "doc_id", ["doc_id", "root"])
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "path"]
    found = got.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, [tuple(s) for s in r.path]) for r in found} == plain_proofs(rows)
    assert len(found) == len(rows) and all(r.folded == r.root for r in found)


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a", "x", "")] * 20, ROWS).withColumn("leaf", manifest.row_digest(F.col("text")))
    found = manifest.prove(df, "leaf", "source", "doc_id", ["doc_id"]).collect()
    assert len(found) == 20 and len({r.root for r in found}) == 1
    assert manifest.prove(df.limit(0), "leaf", "source", "doc_id", ["doc_id"]).count() == 0


def test_an_altered_row_does_not_fold_to_the_root(spark):
    df = spark.createDataFrame(many_rows()[:50], ROWS).withColumn("leaf", manifest.row_digest(F.col("text")))
    other = manifest.fold(manifest.row_digest(F.lit("altered")), F.col("path"))
    assert manifest.prove(df, "leaf", "source", "doc_id", ["doc_id"]).where(other == F.col("root")).count() == 0
