"""Values in their usual form, found in random strings, against the plain expressions that define them."""

import hashlib
import random
import re

import pytest

from linkedcare.llm import personal_data, secret_scan, spans


def luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15)}
SECRETS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)}
#: Scraps that put together often form such values; all are made up for the test.
SCRAPS = {
    "personal": ["a", "b-c", "@", ".", "@x", ".org", "1", "25", "255", "256", "0", "00", "-", " ", "+", "(0", ")", "4111", "1111", "+44 ", "é", "\n"],
    "secret": ["token", "API_key", "apikey", "Password", "'", '"', ":", "=", " ", "abcd", "/+", "AKIA", "ABCDEF", "123456", "deadbeef", "0a" * 9, "é"]}


@pytest.mark.parametrize("name, rules, find", [
    ("personal", PERSONAL, personal_data.plain_personal_data), ("secret", SECRETS, secret_scan.plain_secrets)])
def test_spans_equal_the_plain_expressions(name, rules, find):
    draw = random.Random(name)
    for _ in range(20_000):
        text = "".join(draw.choices(SCRAPS[name], k=draw.randint(1, 24)))
        want = sorted((kind, *m.span()) for kind, (rule, holds) in rules.items() for m in re.finditer(rule, text, re.ASCII) if holds(m))
        assert sorted(find(text)) == want, text


def test_parts_of_thousands_of_zeros():
    text = "0" * 5000 + ".1.1.1"
    assert ("ip", 0, len(text)) in personal_data.plain_personal_data(text)


def test_digest_covers_the_plain_spans_in_order():
    found = [([("b", 4, 9), ("a", 4, 6), ("b", 0, 2)], [("a", 10, 11)])]
    out = spans.summary(found, ("a", "b"))
    assert out["base_sha256"] == [hashlib.sha256(b"b:0:2,a:4:6,b:4:9").hexdigest()]
    assert out["spans"] == ["b:0:2,a:4:6,b:4:9,a:10:11"] and out["n_a"] == [1] and out["n_b"] == [2]
