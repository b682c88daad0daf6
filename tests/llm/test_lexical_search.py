"""Ranked search against a plain computation of every score."""

import collections
import math
import random
import re

from linkedcare.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, n string, terms string", "item_id long, text string, rank string"


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs: list, items: list) -> list:
    counted = [(doc_id, collections.Counter(terms(text))) for doc_id, text, *_ in docs]
    held = collections.Counter(t for _, c in counted for t in c)
    n, length = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    out = []
    for item_id, text, _ in items:
        scores = []
        for doc_id, c in counted:
            m = 25 + 75 * sum(c.values()) * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(x for x in scores if x[0] < 0)[:10], 1)]
    return sorted(out)


def ranking(spark, docs: list, items: list) -> list:
    index = lexical_search.build_index(spark.createDataFrame(docs, DOCS))
    return sorted(tuple(r) for r in lexical_search.search(index, spark.createDataFrame(items, ITEMS)).collect())


def corpus() -> tuple[list, list]:
    draw = random.Random(11)
    words = ["Élan", "ñandú", "x2", "A", *("".join(draw.choices("abcde", k=draw.randint(1, 4))) for _ in range(150))]
    odd = [None, "", "...", "a-b_c'd", "École école ÉCOLE", "w " * 30_000, "same text here", "same text here"]
    texts = odd + [draw.choice(" ,.\n") .join(draw.choices(words, k=draw.choice([3, 3, 40, 400]))) for _ in range(1500)]
    texts += [texts[20]] * 300
    items = [None, "", "zzzz", "same text here", "A a a b", "École"] + [" ".join(draw.choices(words, k=12)) for _ in range(30)]
    return [(k, t, "n", "t") for k, t in enumerate(texts)], [(k, t, "r") for k, t in enumerate(items)]


def test_ranking_equals_plain_scores(spark):
    docs, items = corpus()
    assert ranking(spark, docs, items) == plain_ranking(docs, items)


def test_many_small_passes_find_the_same(spark, monkeypatch):
    docs, items = corpus()
    monkeypatch.setattr(lexical_search, "TERMS_A_PASS", 100)
    monkeypatch.setattr(lexical_search, "DOCS_TOGETHER", 16)
    assert ranking(spark, docs, items) == plain_ranking(docs, items)


def test_empty_tables_and_repeated_items(spark):
    docs, items = corpus()
    assert ranking(spark, [], items) == ranking(spark, docs, []) == []
    assert ranking(spark, docs, items[3:5] * 2 + [(None, "same", "r")]) == plain_ranking(docs, items[3:5])
    parts = [(1, "same text", "r"), (1, "here here", "r")]
    assert ranking(spark, docs, parts) == plain_ranking(docs, [(1, "same text here here", "r")])
