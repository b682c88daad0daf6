"""Language of whole texts by a string kernel: which character n-grams two texts have in common."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.llm.texts import ODD, by_value, map_texts, mixed
from linkedcare.sources.tables import read_table

GRAMS = (1, 2, 3)
BUCKETS = 1 << 13
UNKNOWN = "und"


def presence(texts: list[str]) -> np.ndarray:
    """One row per text that marks the (hashed) n-grams it holds, scaled to length 1."""
    codes = np.frombuffer("\n".join(t.lower() for t in texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.array([len(t.lower()) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(codes)]
    marks = np.zeros((len(texts), BUCKETS), bool)
    gram = np.zeros(len(codes), np.uint64)
    for n in GRAMS:
        gram = gram[:len(codes) - n + 1] * np.uint64(ODD) + codes[n - 1:] + np.uint64(1)
        same = owner[:len(gram)] == owner[n - 1:]
        marks[owner[:len(gram)][same], (mixed(gram[same]) >> np.uint64(51)).astype(np.int64)] = True
    out = marks.astype(np.float32)
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


def fit_languages(texts: list[str], langs: list[str], landmarks: int = 300, ridge: float = 1e-3, seed: int = 3) -> tuple[list[str], np.ndarray]:
    """One-versus-rest kernel ridge regression on Nystroem landmarks: the languages and their weights.

    A kernel value is a product of two presence rows, so the landmarks and their coefficients fold into
    one weight per n-gram and language.
    """
    names = sorted(set(langs))
    if not names:
        return [], np.zeros((BUCKETS, 0), np.float32)
    rows = np.concatenate([presence(texts[k:k + 256]) for k in range(0, len(texts), 256)])
    marks = rows[np.random.default_rng(seed).permutation(len(rows))[:landmarks]]
    kernel, among = rows @ marks.T, marks @ marks.T
    target = np.array([[lang == name for name in names] for lang in langs], float)
    left = kernel.T @ kernel + ridge * len(rows) * among + 1e-6 * np.eye(len(marks))
    return names, (marks.T @ np.linalg.solve(left, kernel.T @ target)).astype(np.float32)


def predict_languages(docs: DataFrame, names: list[str], weights: np.ndarray, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep``, ``lang_pred`` and ``score`` (0 to 1); texts that are null or hold no letter are ``und``, 0."""
    def start(names: list[str], weights: np.ndarray):
        def compute(texts: list) -> dict:
            scores = presence([t or "" for t in texts]) @ weights
            known = [bool(names) and bool(t) and any(c.isalpha() for c in t) for t in texts]
            best = scores.argmax(axis=1) if names else np.zeros(len(texts), int)
            return {"lang_pred": [names[b] if ok else UNKNOWN for b, ok in zip(best, known)],
                    "score": [float(min(max(row[b], 0), 1)) if ok else 0.0 for row, b, ok in zip(scores, best, known)]}
        return compute

    return map_texts(docs, text_col, keep, "lang_pred string, score double", by_value(start, names, weights))


def labelled_sample(docs: DataFrame, label: Column, key: Column, per_label: int) -> list:
    """About ``per_label`` rows (text, label) of each label, chosen by a hash of ``key`` over the whole table."""
    rows = docs.select(F.col("text"), label.alias("label"), F.xxhash64(key).alias("at")).where("text is not null and label is not null")
    counts = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return []
    share = F.lit(False)
    for name, n in counts.items():
        share = share | ((F.col("label") == name) & (F.pmod("at", F.lit(1_000_003)) <= int(1_000_003 * min(1, per_label / n))))
    return rows.where(share).select("text", "label").collect()


def document_languages(spark: SparkSession, tables_dir: str, per_language: int = 400) -> DataFrame:
    """Predicted language of every text in ``documents``.

    A fifth of the rows, by a checksum of the id, is held out: the model learns from about
    ``per_language`` other rows of each language.
    """
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)))
    sample = [r for r in labelled_sample(docs.where(~F.col("held_out")), F.col("lang"), F.col("doc_id"), per_language)
              if any(c.isalpha() for c in r[0])]
    names, weights = fit_languages([r[0] for r in sample], [r[1] for r in sample])
    return predict_languages(docs, names, weights, ["doc_id", "held_out"])
