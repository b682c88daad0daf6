"""Personal data in whole texts: exact patterns, and a trained tagger for the ways people disguise them."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.llm.spans import Span, summary, summary_fields
from linkedcare.llm.tagger import Tagger, windows
from linkedcare.llm.texts import by_value, map_texts
from linkedcare.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

WINDOW, STRIDE = 64, 32
#: Every span of the tagger holds a digit or a way to write "at"; text without either needs no window.
CUE = re.compile(r"[0-9@]|[\[({<] ?(?i:at) ?[\])}>]")
WRITTEN_AT = re.compile(r"\s*[\[({<] ?at ?[\])}>]\s*", re.IGNORECASE)
WRITTEN_DOT = re.compile(r"\s*[\[({<] ?(?:dot|\.) ?[\])}>]\s*", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _below_256(number: str) -> bool:
    """Whether ``number``, given without leading zeros, is at most 255, however long it is."""
    return len(number) < 4 and int(number or 0) < 256


def plain_personal_data(text: str) -> list[Span]:
    """Addresses, card and phone numbers that stand in ``text`` in their usual form."""
    out: list[Span] = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            out.append(("email", start, m.end()))
            done = m.end()
        at = text.find("@", max(at + 1, done))
    if DIGIT.search(text):
        out += [("ip", *m.span()) for m in IP.finditer(text) if all(_below_256(p.lstrip("0")) for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    out.append(("card", *m.span()))
        if "+" in text:
            out += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return out


def _confirmed(kind: str, text: str) -> bool:
    """Whether what the tagger marked is a value of its kind, once the disguise is taken off."""
    digits = "".join(DIGIT.findall(text))
    if kind == "email":
        text = WRITTEN_DOT.sub(".", WRITTEN_AT.sub("@", text))
        local, _, domain = text.partition("@")
        return bool(LOCAL.fullmatch(local) and DOMAIN.fullmatch(domain))
    if kind == "ip":
        parts = re.split(r"\s*[\[(]?(?:\.|dot)[\])]?\s*", text)
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and bool(re.match(r"\(?0|\(?[0-9]{3}\)?[ .-]|\+", text))


def tagged_personal_data(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger marks in each text.

    Overlapping windows are laid over every stretch with a cue and decoded each for itself. Then every
    character takes its tag from the window in which it lies closest to the middle, so that a span
    across window edges comes out whole.
    """
    starts = []
    for k, text in enumerate(texts):
        cells = {m.start() // STRIDE for m in CUE.finditer(text)}
        cells = sorted({c + d for c in cells for d in (-2, -1, 0, 1) if c + d >= -1})
        starts.append(np.array(cells, np.int64) * STRIDE)
    inputs = [windows(" " * STRIDE + t, s + STRIDE, WINDOW) for t, s in zip(texts, starts) if len(s)]
    if not inputs:
        return [[] for _ in texts]
    stacked = np.concatenate(inputs)
    tags = np.concatenate([tagger.tags(stacked[k:k + 2048]) for k in range(0, len(stacked), 2048)])
    out, row = [], 0
    middle = slice((WINDOW - STRIDE) // 2, (WINDOW + STRIDE) // 2)
    for text, begins in zip(texts, starts):
        mine, row = tags[row:row + len(begins)], row + len(begins)
        marks = np.zeros(len(text) + 3 * WINDOW, np.int64)
        for begin, tag in zip(begins, mine):
            marks[begin + WINDOW + middle.start: begin + WINDOW + middle.stop] = tag[middle]
        marks = marks[WINDOW:WINDOW + len(text)]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], marks, [0]))))
        spans = []
        for start, end in zip(edges[:-1], edges[1:]):
            if marks[start]:
                start, end = _trimmed(text, int(start), int(end))
                kind = KINDS[marks[start] - 1] if marks[start] else None
                if kind and _confirmed(kind, text[start:end]):
                    spans.append((kind, start, end))
        out.append(spans)
    return out


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span grown to whole words and cut back to a letter, digit, plus or bracket at its ends."""
    while start > 0 and text[start - 1] in LOCAL_CHARS and text[start] in LOCAL_CHARS:
        start -= 1
    while end < len(text) and text[end] in LOCAL_CHARS and text[end - 1] in LOCAL_CHARS:
        end += 1
    while end - start > 1 and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end - start > 1 and not text[end - 1].isalnum():
        end -= 1
    return start, end


def _example(kind: int, rng: np.random.Generator) -> str:
    """A made-up value in one of the forms in which texts disguise it."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(3, 9)))
    pick = lambda *options: options[rng.integers(len(options))]
    if kind == 1:
        left, right = pick(("(", ")"), ("[", "]"), ("{", "}"), ("<", ">"))
        gap = pick(" ", "")
        at, dot = (f"{gap}{left}{pick(w, w.upper())}{right}{gap}" for w in ("at", "dot"))
        host = [word(), pick("com", "org", "net", "example", "co")]
        return word() + pick("", f".{word()}", digits(2)) + pick(at, at, "@") + pick(dot, dot, ".").join(host)
    if kind == 2:
        return pick("[.]", "(.)", " dot ", ".", "[dot]").join(str(x) for x in rng.integers(1, 256, 4))
    if kind == 3:
        body = pick("4", "5") + digits(14)
        body += next(d for d in "0123456789" if passes_luhn(body + d))
        return pick(".", "/", "  ", "_", "").join(body[k:k + 4] for k in range(0, 16, 4))
    gap = pick(" ", "-", ".")
    return pick(f"({digits(3)}) {digits(3)}{gap}{digits(4)}", f"{digits(3)}{gap}{digits(3)}{gap}{digits(4)}",
                f"00{digits(2)} {digits(3)}{gap}{digits(6)}", f"+{digits(2)} / {digits(3)} / {digits(6)}")


def _other(rng: np.random.Generator) -> str:
    """Numbers and signs that are no personal data."""
    n = [int(x) for x in rng.integers(1, 2000, 4)]
    forms = (f"{n[0]}", f"{n[0]}.{n[1] % 100}", f"{n[0] % 28 + 1}/{n[1] % 12 + 1}/{1900 + n[2] % 130}", f"v{n[0] % 9}.{n[1] % 20}.{n[2] % 9}",
             f"{n[0]}-{n[1]}", f"({n[0]})", f"{n[0]:x}{n[1]:x}{n[2]:x}{n[3]:x}", f"@{n[0]}", f"{n[0] * 1000:,}", "@ ", f"{n[0] % 24}:{n[1] % 60:02}")
    return forms[rng.integers(len(forms))]


def fit_tagger(contexts: list[str], examples: int = 1536, rounds: int = 7, seed: int = 5) -> Tagger:
    """Train on windows of ``contexts`` in which made-up values, whose spans are known, have been set."""
    rng = np.random.default_rng(seed)
    contexts = [c for c in contexts if c] or ["the text of a page "]
    x, y = np.zeros((examples, WINDOW), np.int64), np.zeros((examples, WINDOW), np.int64)
    for k in range(examples):
        text = contexts[rng.integers(len(contexts))]
        begin = rng.integers(max(1, len(text) - WINDOW))
        around = text[begin:begin + WINDOW].ljust(WINDOW)
        kind = int(rng.integers(-1, len(KINDS) + 1))
        value = _example(kind, rng) if kind > 0 else _other(rng)
        at = int(rng.integers(-len(value) // 2, WINDOW))
        line = around[:max(at, 0)] + (" " if at > 0 else "") + value[max(-at, 0):] + " " + around[max(at, 0):]
        x[k] = windows(line, np.array([0]), WINDOW)[0]
        if kind > 0:
            first = max(at, 0) + (at > 0)
            y[k, first:first + len(value[max(-at, 0):])] = kind
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(x, y, rounds)
    return tagger


def find_personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, values of each kind in their usual form, a digest of their spans, and all spans.

    ``n_disguised`` counts the spans that only the tagger found; one that touches a usual form is left
    out. Null and empty texts hold none; repeated rows and null ids each keep their row.
    """
    def start(tagger: Tagger):
        def compute(texts: list) -> dict:
            texts = [t or "" for t in texts]
            base = [plain_personal_data(t) for t in texts]
            more = [[s for s in spans if all(s[2] <= b[1] or b[2] <= s[1] for b in known)]
                    for spans, known in zip(tagged_personal_data(texts, tagger), base)]
            return summary(list(zip(base, more)), KINDS) | {"n_disguised": [len(m) for m in more]}
        return compute

    return map_texts(docs, text_col, [id_col], summary_fields(KINDS) + ", n_disguised long", by_value(start, tagger))


def document_personal_data(spark: SparkSession, tables_dir: str, context_rows: int = 300) -> DataFrame:
    """Personal data in every text of ``documents``; the tagger learns from the texts of ``context_rows`` rows."""
    docs = read_table(spark, tables_dir, "documents")
    rows = docs.select(F.col("text")).where("text is not null").limit(context_rows).collect()
    return find_personal_data(docs, fit_tagger([r[0] for r in rows]))
