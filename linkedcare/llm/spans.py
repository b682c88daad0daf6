"""Spans found in texts: a kind with the code points where it starts and ends (end exclusive)."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]


def as_text(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` joined by commas, in order of start, then of kind, then of end."""
    order = {k: n for n, k in enumerate(kinds)}
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], order[x[0]], x[2])))


def summary(found: list[tuple[list[Span], list[Span]]], kinds: tuple[str, ...]) -> dict:
    """Columns for (pattern spans, added spans) of each text: counts per kind, a digest, all spans."""
    out: dict = {f"n_{k}": [sum(s[0] == k for s in base) for base, _ in found] for k in kinds}
    out["base_sha256"] = [hashlib.sha256(as_text(base, kinds).encode()).hexdigest() for base, _ in found]
    out["spans"] = [as_text([*base, *more], kinds) for base, more in found]
    return out


def summary_fields(kinds: tuple[str, ...]) -> str:
    return ", ".join(f"n_{k} long" for k in kinds) + ", base_sha256 string, spans string"


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each stretch that spans cover replaced by the kind of its first span in brackets."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]
