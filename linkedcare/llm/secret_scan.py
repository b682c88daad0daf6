"""Secrets in whole texts, also behind URL and Unicode escapes, base64 and compression, however nested."""

from __future__ import annotations

import base64
import bz2
import gzip
import lzma
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from linkedcare.llm.spans import Span, masked, summary, summary_fields
from linkedcare.llm.texts import map_texts
from linkedcare.sources.tables import read_table

#: From the start and end of a span in a decoded layer to those of the stretch that it was decoded from.
Place = Callable[[int, int], tuple[int, int]]

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
#: The shortest secret that a text can hold has 14 characters, which base64 writes as 19 and padding.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{19,}={0,2}")
#: Base64 that goes on over line breaks, maybe indented or quoted as in a mail, and the part on each line.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:[\x20\t]*+\r?\n[\x20\t>]*+[A-Za-z0-9+/_-]++)++={0,2}")
PART = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: How compressed data begins, and what unpacks it.
PACKED = ((b"\x1f\x8b", gzip.decompress), (b"\x78\x01", zlib.decompress), (b"\x78\x5e", zlib.decompress),
          (b"\x78\x9c", zlib.decompress), (b"\x78\xda", zlib.decompress), (b"BZh", bz2.decompress),
          (b"\xfd7zXZ\x00", lzma.decompress))


def plain_secrets(text: str) -> list[Span]:
    """Secrets that stand in ``text`` as they are: assignments, access key ids and long hexadecimal runs."""
    out: list[Span] = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        out += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        out += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    at = 0
    while hit := LONG_HEX.search(text, at):
        at = HEX.match(text, hit.start()).end()
        out.append(("hex", hit.start(), at))
    return out


def _unescaped(text: str) -> tuple[str, np.ndarray, np.ndarray] | None:
    """``text`` with its escapes decoded, and for each character where its source starts and ends."""
    chars, starts, ends, at = [], [], [], 0
    for m in ESCAPE.finditer(text):
        raw = m[0]
        try:
            if raw[0] == "%":
                new = bytes.fromhex(raw.replace("%", "")).decode()
                widths = [3 * len(c.encode()) for c in new]
            else:
                new = bytes.fromhex(raw.replace("\\u", "")).decode("utf-16-be")
                widths = [6 * (1 + (ord(c) > 0xFFFF)) for c in new]
        except UnicodeDecodeError:
            continue
        stops = m.start() + np.cumsum(widths)
        chars += [text[at:m.start()], new]
        starts += [np.arange(at, m.start()), stops - widths]
        ends += [np.arange(at, m.start()) + 1, stops]
        at = m.end()
    if not chars:
        return None
    rest = np.arange(at, len(text))
    return "".join(chars) + text[at:], np.concatenate([*starts, rest]), np.concatenate([*ends, rest + 1])


def _unpacked(run: str) -> tuple[str, bool] | None:
    """The text that a base64 run holds, decompressed as often as it is compressed, and whether it was.

    None if it isn't text.
    """
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    if len(run) % 4 == 1:
        return None
    data, packed = base64.b64decode(run + "=" * (-len(run) % 4)), False
    while unpack := next((f for magic, f in PACKED if data.startswith(magic)), None):
        try:
            data, packed = unpack(data), True
        except (OSError, EOFError, ValueError, zlib.error, lzma.LZMAError):
            break
    try:
        return data.decode(), packed
    except UnicodeDecodeError:
        return None


def _joined(text: str, parts: list[tuple[int, int]]) -> tuple[str, Place] | None:
    """The text that base64 over several lines holds. A span of it comes from the lines that it was written on."""
    lines = [text[s:e] for s, e in parts]
    if len(set(lines)) == 1 or sum(map(len, lines)) < 19 or not (whole := _unpacked("".join(lines))):
        return None
    inner, packed = whole
    if packed:
        alone = _unpacked(lines[0])
        return None if alone and alone[1] else (inner, lambda s, e: (parts[0][0], parts[-1][1]))
    ends = np.cumsum([len(x) for x in lines])

    def place(s: int, e: int) -> tuple[int, int]:
        before = len(inner[:s].encode())
        after = before + len(inner[s:e].encode())
        first, last = np.searchsorted(ends, (before * 4 // 3, (after * 4 - 1) // 3), "right")
        return parts[first][0], parts[last][1]
    return inner, place


def _wrapped(text: str) -> Iterator[tuple[str, Place]]:
    """What base64 broken into lines holds: lines of one width, of which the last may be shorter.

    A word before or after the block can look like a line of it; so where the lines together hold no text,
    they are tried without the last, and then from the next line of another width.
    """
    for m in WRAPPED.finditer(text):
        parts = [p.span() for p in PART.finditer(text, *m.span())]
        width = [e - s for s, e in parts]
        at = 0
        while at < len(parts) - 1:
            end = at + 2
            while end < len(parts) and width[end] == width[at + 1]:
                end += 1
            steady = end
            if end < len(parts) and width[end] < width[at + 1]:
                end += 1
            for stop in (end, end - 1):
                if stop - at > 1 and (layer := _joined(text, parts[at:stop])):
                    yield layer
                    at = stop
                    break
            else:
                at = at + 1 if width[at] != width[at + 1] else steady


def _layers(text: str) -> Iterator[tuple[str, Place]]:
    """What decoding ``text`` once brings up, each with the function from its spans to those of ``text``."""
    if ("%" in text or "\\u" in text) and (decoded := _unescaped(text)):
        inner, starts, ends = decoded
        yield inner, lambda s, e: (int(starts[s]), int(ends[e - 1]))
    for m in BASE64.finditer(text):
        if layer := _unpacked(m[0]):
            yield layer[0], lambda s, e, whole=m.span(): whole
    if "\n" in text:
        yield from _wrapped(text)


def hidden_secrets(text: str) -> list[Span]:
    """Secrets in the layers that decoding ``text`` brings up, as spans of ``text`` that hold them.

    Each different content is decoded once, however often it occurs, so the work ends. Its secrets are
    then handed to every place where it occurs, and from there on outwards until ``text`` is reached.
    """
    plain, places, work = {text: set()}, {text: []}, [text]
    while work:
        outer = work.pop()
        for inner, place in _layers(outer):
            if inner not in plain:
                plain[inner], places[inner] = set(plain_secrets(inner)), []
                work.append(inner)
            places[inner].append((outer, place))
    found: dict[str, set[Span]] = {layer: set() for layer in plain}
    moves = [(layer, span) for layer, spans in plain.items() for span in spans]
    while moves:
        inner, (kind, s, e) = moves.pop()
        for outer, place in places[inner]:
            start, end = place(s, e)
            span = (kind, start, end)
            untouched = (kind, s, e) in plain[inner] and outer[start:end] == inner[s:e]
            if not untouched and span not in found[outer]:
                found[outer].add(span)
                moves.append((outer, span))
    return _outermost(found[text])


def _outermost(spans: set[Span]) -> list[Span]:
    """``spans`` without those that lie within another of their kind: the same secret, decoded from a part."""
    out, reach = [], dict.fromkeys(KINDS, -1)
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if end > reach[kind]:
            out.append((kind, start, end))
            reach[kind] = end
    return sorted(out)


def _scan(text: str | None) -> tuple[list[Span], list[Span]]:
    if not text:
        return [], []
    base = plain_secrets(text)
    return base, [s for s in hidden_secrets(text) if s not in base]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, secrets of each kind in plain sight, a digest of their spans, and all spans.

    ``n_hidden`` counts the spans that only decoding shows. Null and empty texts hold none; repeated rows
    and null ids each keep their row.
    """
    def compute(texts: list) -> dict:
        found = [_scan(t) for t in texts]
        return summary(found, KINDS) | {"n_hidden": [len(more) for _, more in found]}

    return map_texts(docs, text_col, [id_col], summary_fields(KINDS) + ", n_hidden long", lambda: compute)


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with every secret in their texts replaced by its kind; null texts stay null."""
    def compute(texts: list) -> dict:
        return {text_col: [t and masked(t, [s for spans in _scan(t) for s in spans]) for t in texts]}

    others = [c for c in docs.columns if c != text_col]
    return map_texts(docs, text_col, others, f"`{text_col}` string", lambda: compute).select(docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``."""
    return scan_secrets(read_table(spark, tables_dir, "documents"))
