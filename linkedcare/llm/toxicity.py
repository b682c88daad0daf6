"""Toxic texts and the sentences that make them so, learnt from labels of whole texts only.

A text is toxic if at least one of its sentences is. With the sentences' probabilities p, the text's is
1 - (1 - p1)(1 - p2)..., a "noisy or". Training moves the sentences' scores until the texts' fit the labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.llm.texts import ODD, Words, by_value, map_texts, mixed, saved
from linkedcare.sources.tables import read_table

BUCKET_BITS = 18
BEGINNINGS = (5, 7)
#: A text counts as toxic, and a sentence as a cause of it, from these probabilities on.
TOXIC_TEXT, TOXIC_SENTENCE = 0.7, 0.5
#: How much toxic texts weigh in training, together; clean ones have the rest.
TOXIC_SHARE = 0.25
ENDS = np.array([ord(c) for c in ".!?…。！？"], np.uint32)


def sentences(texts: list) -> tuple[Words, np.ndarray]:
    """The words of ``texts`` and the number of each word's sentence, counted through all texts.

    A sentence ends with a line, with its text, or after a word that closes with a full stop or the like.
    """
    words = Words(texts, bare=True)
    line = np.concatenate(([0], np.cumsum(words.codes == 10)))[words.starts]
    new = np.ones(len(words.starts), bool)
    new[1:] = (line[1:] != line[:-1]) | (words.text_of[1:] != words.text_of[:-1]) | np.isin(words.codes[words.ends[:-1] - 1], ENDS)
    return words, np.cumsum(new) - 1


def _features(words: Words, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and beginnings of longer words, and the sentence of each.

    Beginnings catch a word in all its inflected and compound forms.
    """
    keys, owners = [words.hashes], [sentence]
    for size in BEGINNINGS:
        long = np.flatnonzero(words.ends - words.starts > size)
        key = np.full(len(long), size, np.uint64)
        for k in range(size):
            code = words.codes[words.starts[long] + k]
            key = key * np.uint64(ODD) + np.where((code >= 65) & (code <= 90), code + 32, code).astype(np.uint64)
        keys.append(mixed(key))
        owners.append(sentence[long])
    return (np.concatenate(keys) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(owners)


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def _parts(texts: list[str], size: int = 64):
    """For some texts at a time: the first one's number, the text of each sentence, and the sentence of each feature."""
    for start in range(0, len(texts), size):
        words, sentence = sentences(texts[start:start + size])
        text_of = words.text_of[np.flatnonzero(np.diff(sentence, prepend=-1))]
        feature, sentence = _features(words, sentence)
        yield start, text_of, sentence, feature


def _telling(held: np.ndarray, held_toxic: np.ndarray, texts: int, toxic: int) -> np.ndarray:
    """Which words stand in toxic texts more often than chance explains, by a likelihood ratio test.

    ``held`` and ``held_toxic`` count the texts, and the toxic ones, that hold each word. With as many tests
    as there are words, chance alone passes about one.
    """
    clean = held - held_toxic
    share = toxic / texts
    ratio = 2 * (held_toxic * np.log(np.maximum(held_toxic, 1) / (held * share)) + clean * np.log(np.maximum(clean, 1) / (held * (1 - share))))
    return (held_toxic > held * share) & (ratio > 2 * np.log(len(held)))


def fit_sentences(texts: list[str], toxic: list[int], steps: int = 300, rate: float = 0.1, decay: float = 1e-5) -> np.ndarray:
    """One weight per hashed word and a constant (the last), so that the noisy or of sentences fits ``toxic``.

    Only words count that toxic texts hold more often than chance explains. Toxic texts together
    weigh a fixed share, however rare they are.
    """
    weights = np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    label = np.array(toxic, bool)
    if label.all() or not label.any():
        weights[-1] = 20 if len(label) and label.all() else -20
        return weights
    held, held_toxic = (np.zeros(1 << BUCKET_BITS, np.int64) for _ in range(2))
    for start, text_of, sentence, feature in _parts(texts):
        holder, bucket = np.divmod(np.unique(text_of[sentence] << BUCKET_BITS | feature), 1 << BUCKET_BITS)
        held += np.bincount(bucket, minlength=len(held))
        held_toxic += np.bincount(bucket[label[start + holder]], minlength=len(held))
    bucket = np.flatnonzero(held)
    bucket = bucket[_telling(held[bucket], held_toxic[bucket], len(texts), label.sum())]
    place = np.full(1 << BUCKET_BITS, -1)
    place[bucket] = np.arange(len(bucket))
    # Each feature once a sentence.
    owners, pairs, count = [], [], 0
    for start, text_of, sentence, feature in _parts(texts):
        told = np.flatnonzero(place[feature] >= 0)
        pairs.append(np.unique((sentence[told] + count) * len(bucket) + place[feature[told]]))
        owners.append(text_of + start)
        count += len(text_of)
    text_of, (sentence_of, word) = np.concatenate(owners), np.divmod(np.concatenate(pairs), max(len(bucket), 1))
    importance = np.where(label, TOXIC_SHARE / label.mean(), (1 - TOXIC_SHARE) / (1 - label.mean()))
    w, first, second = np.zeros(len(bucket) + 1), np.zeros(len(bucket) + 1), np.zeros(len(bucket) + 1)
    w[-1] = -6.0
    for step in range(1, steps + 1):
        z = np.bincount(sentence_of, w[word], len(text_of)) + w[-1]
        p = 1 / (1 + np.exp(-z))
        whole = np.maximum(-np.expm1(-np.bincount(text_of, _softplus(z), len(texts))), 1e-9)
        pull = (np.where(label, whole - 1, whole) * importance / whole)[text_of] * p
        slope = np.append(np.bincount(word, pull[sentence_of], len(bucket)), pull.sum()) / len(texts) + decay * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        w -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights[bucket], weights[-1] = w[:-1], w[-1]
    return weights


def _score(weights: np.ndarray):
    def compute(texts: list) -> dict:
        words, sentence = sentences(texts)
        n = int(sentence[-1]) + 1 if len(sentence) else 0
        first = np.flatnonzero(np.diff(sentence, prepend=-1))
        feature, owner = _features(words, sentence)
        heavy = np.flatnonzero(weights[feature])
        pairs = np.unique(owner[heavy] << BUCKET_BITS | feature[heavy])
        z = np.bincount(pairs >> BUCKET_BITS, weights[pairs & ((1 << BUCKET_BITS) - 1)], n) + float(weights[-1])
        text_of = words.text_of[first]
        toxic = -np.expm1(-np.bincount(text_of, _softplus(z), len(texts)))
        p = 1 / (1 + np.exp(-z))
        cause = np.flatnonzero(p >= TOXIC_SENTENCE)
        last = np.append(first[1:], len(sentence)) - 1
        ends = np.concatenate(([0], np.cumsum(np.bincount(text_of[cause], minlength=len(texts))))).astype(np.int32)
        offset = words.text_starts[text_of[cause]]
        spans = pa.StructArray.from_arrays(
            [pa.array((words.starts[first[cause]] - offset).astype(np.int32)), pa.array((words.ends[last[cause]] - offset).astype(np.int32)),
             pa.array(p[cause])], names=["start", "end", "score"])
        return {"score": toxic, "predicted": (toxic >= TOXIC_TEXT).astype(np.int32), "sentences": pa.ListArray.from_arrays(ends, spans)}
    return compute


def score_toxicity(docs: DataFrame, weights: np.ndarray, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep``, ``score`` (0 to 1), ``predicted`` (1 from 0.7 on) and the offending ``sentences``.

    Sentences have their place in code points (end exclusive) and their own score. Texts that are null or
    hold no word have score 0. Equal texts have equal scores.
    """
    return map_texts(docs, text_col, keep, "score double, predicted int, sentences array<struct<start:int,end:int,score:double>>",
                     by_value(_score, weights))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, characters: int, longest: int = 200_000) -> list:
    """Rows (text, label) to learn from: about ``per_label`` texts of each label, and about ``characters`` of it in all.

    ``docs`` have doc_id and text, ``labels`` doc_id and label. Which texts are taken is decided by a hash of them
    over the whole table. Texts of more than ``longest`` characters are no examples; so the size of the result is
    bounded whatever the table holds. Only sizes and hashes are joined with the labels, and then the few chosen ids
    with the texts.
    """
    sizes = docs.select("doc_id", F.length("text").alias("size"), F.pmod(F.xxhash64("text"), F.lit(1_000_003)).alias("place"))
    rows = saved(sizes.where((F.col("size") > 0) & (F.col("size") <= longest)).join(labels.where("label is not null"), "doc_id"), "labelled")
    chosen = F.lit(False)
    for value, n, size in rows.groupBy("label").agg(F.count("*"), F.sum("size")).collect():
        chosen = chosen | ((F.col("label") == value) & (F.col("place") <= int(1_000_003 * min(1.0, per_label / n, characters / size))))
    texts = docs.join(F.broadcast(rows.where(chosen).select("doc_id", "label")), "doc_id").select("text", "label")
    return sorted(set(map(tuple, texts.collect())))


def document_toxicity(spark: SparkSession, tables_dir: str, per_label: int = 3000, characters: int = 12_000_000) -> DataFrame:
    """Toxicity of every text in ``documents``.

    A third of the rows, by a checksum of the id, is held out: the model learns from labels of other rows,
    from at most about ``per_label`` texts and ``characters`` characters for each label.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    sample = labelled_texts(docs.where(~F.col("held_out")), labels, per_label, characters)
    return score_toxicity(docs, fit_sentences([r[0] for r in sample], [r[1] for r in sample]), ["doc_id", "held_out"])
