"""Text quality without labels: rules vote, their accuracies are estimated, and a scorer learns from the result."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.llm.texts import Words, by_value, map_texts, mixed
from linkedcare.sources.tables import read_table

BUCKETS = 1 << 12
#: For each rule: what it measures, up to which value it finds a text good, and from which value bad.
RULES = (("words equal to the one before", 0.05, 0.2), ("capitals among letters", 0.25, 0.5),
         ("signs among characters", 0.06, 0.12), ("words without letter or digit", 0.08, 0.2),
         ("repeated five-word runs", 0.3, 0.6), ("words that end in two signs", 0.05, 0.2))
FEWEST_WORDS = 8
#: A rule accuses good texts at most this often and bad ones at least this often. Without these bounds the
#: estimate takes one sort of bad text for the whole bad class, as rules for the same sort vote alike.
FALSE_ALARMS, HITS = 0.005, 0.15


def _classes(codes: np.ndarray) -> np.ndarray:
    """0 space, 1 small letter, 2 capital, 3 digit, 4 common punctuation, 5 other sign, for each character."""
    table = np.array([0 if chr(c).isspace() else 2 if chr(c).isupper() else 1 if chr(c).isalpha() else 3 if chr(c).isdigit()
                      else 4 if chr(c) in ".,;:'\"?-()" else 5 for c in range(1024)], np.int8)
    return np.where(codes < 1024, table[np.minimum(codes, 1023)], 1)


def _shapes(texts: list) -> tuple:
    """The words of ``texts``, each word's shape as a number, and what the rules measure of each word."""
    words = Words(texts)
    kind = _classes(words.codes)
    of, first, last = words.text_of, words.starts, words.ends - 1
    sums = {c: np.concatenate(([0], np.cumsum(kind == c))) for c in (1, 2, 3, 5)}
    inside = {c: sums[c][words.ends] - sums[c][first] for c in sums}
    again = np.zeros(len(of), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
    double = (kind[last] >= 4) & (kind[np.maximum(last - 1, 0)] >= 4) & (words.ends - first > 1)
    shape = (kind[first] + 6 * kind[last] + 36 * np.minimum(words.ends - first, 15) + 576 * again + 1152 * np.minimum(inside[2], 2)
             + 3456 * np.minimum(inside[5], 3)).astype(np.uint64)
    return words, shape, again, double, inside


def _measures(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Values of the rules for each text, and its number of words."""
    words, _, again, double, inside = _shapes(texts)
    n, of = len(texts), words.text_of

    def share(values: np.ndarray, among: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(of, values, n) / np.maximum(np.bincount(of, among, n), 1)

    runs, at = words.shingles(5)
    keyed = np.sort((of[at].astype(np.uint64) << np.uint64(48)) | (runs >> np.uint64(16)))
    same = np.zeros(len(runs), bool)
    same[1:] = keyed[1:] == keyed[:-1]
    owner = (keyed >> np.uint64(48)).astype(np.int64)
    letters = inside[1] + inside[2]
    values = np.stack([share(again), share(inside[2], letters), share(inside[5], words.ends - words.starts), share(letters + inside[3] == 0),
                       np.bincount(owner, same, n) / np.maximum(np.bincount(owner, minlength=n), 1), share(double)], axis=1)
    return values, np.bincount(of, minlength=n)


def votes(texts: list) -> np.ndarray:
    """For each text and rule 0 (abstains), 1 (good) or 2 (bad). All rules abstain on very short texts."""
    values, count = _measures(texts)
    good, bad = (np.array([r[k] for r in RULES]) for k in (1, 2))
    return np.where(count[:, None] < FEWEST_WORDS, 0, np.where(values >= bad, 2, np.where(values <= good, 1, 0)))


def features(texts: list) -> np.ndarray:
    """Hashed counts of word shapes and of pairs of neighbouring shapes, scaled to length 1."""
    words, shape, *_ = _shapes(texts)
    of = words.text_of
    cells = []
    pair = np.flatnonzero(of[1:] == of[:-1])
    for owner, code in ((of, shape), (of[pair], shape[pair] * np.uint64(65_537) + shape[pair + 1] + np.uint64(1 << 40))):
        cells.append(owner * BUCKETS + (mixed(code + np.uint64(1)) >> np.uint64(52)).astype(np.int64))
    out = np.bincount(np.concatenate(cells), minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS).astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)


def estimate_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that texts with each pattern of votes are bad, by expectation-maximisation.

    Each round estimates how often each rule votes how on good and on bad texts, then how likely each
    pattern is under both. At the start each vote against a text leaves a third of the trust in it.
    """
    bad = np.clip(1 - 0.33 ** (patterns == 2).sum(axis=1), 0.02, 0.98)
    for _ in range(rounds):
        scores = []
        for weight, low, high in ((counts * (1 - bad), 1e-6, FALSE_ALARMS), (counts * bad, HITS, 0.999)):
            score = np.full(len(patterns), np.log(weight.sum() + 1))
            for vote in patterns.T:
                cases = np.bincount(vote, weight, 3) + 1
                accuses = np.clip(cases[2] / cases[1:].sum(), low, high)
                score += np.log(np.array([1, 1 - accuses, accuses]))[vote]
            scores.append(score)
        bad = 1 / (1 + np.exp(np.clip(scores[0] - scores[1], -50, 50)))
    return bad


def fit_scorer(rows: np.ndarray, bad: np.ndarray, rounds: int = 150, rate: float = 8.0) -> np.ndarray:
    """Weights (the last is the constant) of a logistic scorer for the probability of being bad."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    share = np.clip(bad.mean() if len(bad) else 0.5, 0.01, 0.99)
    importance = np.where(bad > 0.5, 0.5 / share, 0.5 / (1 - share))
    weights = np.zeros(rows.shape[1], np.float32)
    for _ in range(rounds if len(rows) else 0):
        wrong = ((1 / (1 + np.exp(-rows @ weights)) - bad) * importance).astype(np.float32)
        weights -= rate * (rows.T @ wrong / len(rows) + 1e-5 * weights)
    return weights


def learn_quality(docs: DataFrame, text_col: str = "text", sample_rows: int = 3000) -> np.ndarray:
    """Fit the scorer: vote patterns are counted over all texts, the scorer sees about ``sample_rows`` of them."""
    code = 3 ** np.arange(len(RULES))
    voted = map_texts(docs, text_col, [], "pattern int", lambda: lambda texts: {"pattern": (votes(texts) @ code).astype(np.int32)})
    counted = voted.groupBy("pattern").count().toPandas()
    if not len(counted):
        return np.zeros(BUCKETS + 1, np.float32)
    patterns = counted["pattern"].to_numpy()[:, None] // code % 3
    posterior = dict(zip(counted["pattern"], estimate_posteriors(patterns, counted["count"].to_numpy())))
    share = min(1.0, sample_rows / counted["count"].sum())
    chosen = F.pmod(F.xxhash64(text_col), F.lit(1_000_003)) <= int(1_000_003 * share)
    texts = [r[0] for r in docs.where(F.col(text_col).isNotNull() & chosen).select(text_col).distinct().collect()]
    parts = [texts[k:k + 128] for k in range(0, len(texts), 128)]
    bad = np.array([posterior.get(p, 0.0) for part in parts for p in votes(part) @ code])
    return fit_scorer(np.concatenate([features(p) for p in parts]) if parts else np.zeros((0, BUCKETS), np.float32), bad)


def score_quality(docs: DataFrame, weights: np.ndarray, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep``, ``quality`` (0 to 1) and ``accepted`` (at least 0.5).

    Null texts and texts without words have quality 0; texts too short for the rules are accepted.
    """
    def start(weights: np.ndarray):
        def compute(texts: list) -> dict:
            good = 1 / (1 + np.exp(features(texts) @ weights[:-1] + weights[-1]))
            count = np.bincount(Words(texts).text_of, minlength=len(texts))
            good = np.where(count == 0, 0, np.where(count < FEWEST_WORDS, np.maximum(good, 0.5), good)).astype(float)
            return {"quality": good, "accepted": good >= 0.5}
        return compute

    return map_texts(docs, text_col, keep, "quality double, accepted boolean", by_value(start, weights))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every text in ``documents``, and whether it is good enough to train on."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, learn_quality(docs), ["doc_id"])
