"""Deterministic authenticated encryption: AES-SIV (RFC 5297) from Spark's own AES.

Spark offers AES in ECB, CBC and GCM modes but no SIV. SIV is built here from
two primitives Spark does have:

* the raw block cipher ``E(k, x)``: the first 16 bytes of ``aes_encrypt(x, k, 'ECB')``;
* CBC-MAC: with a zero IV, Spark returns ``IV || c1..cn || pad``, and ``cn`` is the MAC.

CMAC (RFC 4493) is CBC-MAC with the last block masked by a subkey. S2V with one
associated-data string ``A`` and plaintext ``P`` is::

    D = dbl(CMAC(0^128)) xor CMAC(A)             -- constant per key and label
    V = CMAC(P xorend D)          if |P| >= 16
        CMAC(dbl(D) xor pad(P))   otherwise
    C = P xor CTR(k2, V with bits 63 and 31 cleared)

The output is ``V || C``. Everything per row is a built-in expression: XOR of
binary values goes through 64-bit words (``conv`` to signed longs, ``^``,
``hex``), the counter blocks through ``sequence`` and ``transform``. Per-key and
per-label constants are computed once by Spark on a one-row DataFrame and
enter row plans as scalar subqueries, so no key material is printed in a plan.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.functions.secrets import secret_row

_ZERO_HEX = "0" * 32
_MASK31 = 0x7FFFFFFF
_MASK32 = 0xFFFFFFFF


def _i(v: int) -> Column:
    return F.lit(v)


def _w64(h: Column) -> Column:
    """16 hex digits as a signed 64-bit word."""
    return F.conv(h, 16, -10).cast("bigint")


def _hex64(x: Column) -> Column:
    return F.lpad(F.hex(x), 16, "0")


def xor_block(a: Column, b: Column) -> Column:
    """XOR of two 16-byte values given as 32 hex digits, as two 64-bit words (upper-case hex)."""
    return F.concat(*[_hex64(_w64(a.substr(_i(1 + 16 * i), _i(16))).bitwiseXOR(_w64(b.substr(_i(1 + 16 * i), _i(16)))))
                      for i in range(2)])


def xor_prefix(a: Column, b: Column, n: Column) -> Column:
    """XOR of the first ``n`` hex digits (an even count) of ``a`` and ``b``."""
    words = F.ceil(n / 16).cast("int")
    a_p = F.rpad(a.substr(_i(1), n), words * 16, F.lit("0"))
    b_p = F.rpad(b.substr(_i(1), n), words * 16, F.lit("0"))
    xored = F.transform(
        F.sequence(_i(0), words - 1),
        lambda i: _hex64(_w64(a_p.substr(i * 16 + 1, _i(16))).bitwiseXOR(_w64(b_p.substr(i * 16 + 1, _i(16))))))
    return F.when(n == 0, F.lit("")).otherwise(F.array_join(xored, "").substr(_i(1), n))


def _word32(h: Column, i: int) -> Column:
    return F.conv(h.substr(_i(8 * i + 1), _i(8)), 16, 10).cast("bigint")


def _hex32(x: Column) -> Column:
    return F.lpad(F.hex(x), 8, "0")


def dbl(h: Column) -> Column:
    """Doubling in GF(2^128) as RFC 5297 defines it, on 32 hex digits."""
    w = [_word32(h, i) for i in range(4)]
    out = []
    for i in range(3):
        out.append(_hex32(F.shiftleft(w[i], 1).bitwiseAND(_MASK32).bitwiseOR(F.shiftright(w[i + 1], 31))))
    out.append(_hex32(F.shiftleft(w[3], 1).bitwiseAND(_MASK32).bitwiseXOR(F.shiftright(w[0], 31) * 0x87)))
    return F.concat(*out)


def aes_block(key: Column, block_hex: Column) -> Column:
    """Raw AES of one 16-byte block (hex in, hex out)."""
    return F.hex(F.aes_encrypt(F.unhex(block_hex), key, F.lit("ECB"), F.lit("PKCS")).substr(_i(1), _i(16)))


def cmac(key: Column, msg_hex: Column, k1s: Column, k2s: Column) -> Column:
    """AES-CMAC (RFC 4493) of a hex message of any length, given the two subkeys."""
    n = F.length(msg_hex)
    blocks = F.greatest(F.ceil(n / 32), _i(1)).cast("int")
    complete = (n > 0) & (n % 32 == 0)
    head_len = (blocks - 1) * 32
    head = msg_hex.substr(_i(1), head_len)
    last = msg_hex.substr(head_len + 1, _i(32))
    last = xor_block(F.when(complete, last).otherwise(F.rpad(F.concat(last, F.lit("80")), 32, "0")),
                     F.when(complete, k1s).otherwise(k2s))
    mac_chain = F.aes_encrypt(F.unhex(F.concat(head, last)), key, F.lit("CBC"), F.lit("PKCS"), F.unhex(F.lit(_ZERO_HEX)))
    return F.hex(mac_chain.substr(blocks * 16 + 1, _i(16)))


def associated_data(label: str, version: str, algorithm: str = "aes-siv") -> bytes:
    """Associated data binding a pseudonym to its field and key version (sorted-key JSON)."""
    return json.dumps({"algorithm": algorithm, "field": label, "key_version": version},
                      sort_keys=True).encode("utf-8")


class SivKey:
    """One AES-SIV key (32, 48 or 64 bytes): first half for S2V, second half for CTR."""

    def __init__(self, spark: SparkSession, key: bytes):
        if len(key) not in (32, 48, 64):
            raise ValueError("AES-SIV keys are 32, 48 or 64 bytes")
        half = len(key) // 2
        k = F.col("key")
        k1 = k.substr(_i(1), _i(half))
        k2 = k.substr(_i(half + 1), _i(half))
        lval = aes_block(k1, F.lit(_ZERO_HEX))
        self._base = (secret_row(spark, {"key": key})
                      .select(k1.alias("k1"), k2.alias("k2"), lval.alias("l"))
                      .select("k1", "k2", dbl(F.col("l")).alias("k1s"))
                      .select("k1", "k2", "k1s", dbl(F.col("k1s")).alias("k2s")))
        self._by_ad: dict[bytes, Column] = {}
        self._spark = spark

    def constants(self, ad: bytes) -> Column:
        """Struct of per-key, per-associated-data constants, as one scalar subquery.

        Spark derives them once in a one-row job; the values are then held in a
        one-row relation, so every use in a row plan is a trivial subquery that
        prints no key material.
        """
        if ad not in self._by_ad:
            k1, k1s, k2s = F.col("k1"), F.col("k1s"), F.col("k2s")
            d0 = aes_block(k1, k1s)  # CMAC of the zero block
            d = xor_block(dbl(d0), cmac(k1, F.lit(ad.hex().upper()), k1s, k2s))
            row = (self._base.select("k1", "k2", "k1s", "k2s", d.alias("d"))
                   .select("k1", "k2", "k1s", "k2s", "d", xor_block(dbl(F.col("d")), k1s).alias("short"))
                   .first())
            values = row.asDict()
            short = bytes.fromhex(values["short"])
            words = [int.from_bytes(short[i:i + 8], "big", signed=True) for i in (0, 8)]
            schema = ("c struct<k1: binary, k2: binary, k1s: string, k2s: string, d: string, short: string, "
                      "short_bin: binary, short_w0: bigint, short_w1: bigint>")
            held = self._spark.createDataFrame(
                [((values["k1"], values["k2"], values["k1s"], values["k2s"], values["d"], values["short"],
                   bytearray(short), *words),)], schema)
            self._by_ad[ad] = held.scalar()
        return self._by_ad[ad]


def long_tag(c: Column, p_hex: Column) -> Column:
    """S2V tag (hex) of a hex plaintext of 16 bytes or more: ``CMAC(P xorend D)``."""
    n = F.length(p_hex)
    xored_end = F.concat(p_hex.substr(_i(1), n - 32), xor_block(p_hex.substr(n - 31, _i(32)), c["d"]))
    return cmac(c["k1"], xored_end, c["k1s"], c["k2s"])


def s2v(c: Column, p_hex: Column) -> Column:
    """Synthetic IV (tag) of a hex plaintext under constants ``c``."""
    n = F.length(p_hex)
    short = aes_block(c["k1"], xor_block(F.rpad(F.concat(p_hex, F.lit("80")), 32, "0"), c["short"]))
    return F.when(n < 32, short).otherwise(long_tag(c, p_hex))


def counter_blocks(tag_hex: Column, n: Column) -> Column:
    """CTR input (hex): enough counter blocks for ``n`` hex digits, from the cleared tag."""
    high = tag_hex.substr(_i(1), _i(16))
    w2 = F.conv(tag_hex.substr(_i(17), _i(8)), 16, 10).cast("bigint").bitwiseAND(_MASK31)
    w3 = F.conv(tag_hex.substr(_i(25), _i(8)), 16, 10).cast("bigint").bitwiseAND(_MASK31)
    prefix = F.concat(high, _hex32(w2))
    blocks = F.greatest(F.ceil(n / 32), _i(1)).cast("int")
    counters = F.transform(F.sequence(_i(0), blocks - 1), lambda i: F.concat(prefix, _hex32(w3 + i)))
    return F.array_join(counters, "")


def keystream(c: Column, counters_hex: Column) -> Column:
    """AES of each counter block under the CTR half of the key (hex)."""
    return F.hex(F.aes_encrypt(F.unhex(counters_hex), c["k2"], F.lit("ECB"), F.lit("PKCS")))


_PAD_BLOCK_HEX = "80" + "00" * 15


def short_tag(c: Column, p: Column) -> Column:
    """S2V tag (binary) of a plaintext shorter than 16 bytes: ``E(k1, pad(P) xor C)``.

    The XOR with the constant ``C = dbl(D) xor K1`` is done by AES itself: CBC
    mode XORs the first block with its IV, so the IV is set to ``C``.
    """
    padded = F.concat(p, F.unhex(F.lit(_PAD_BLOCK_HEX)).substr(_i(1), 16 - F.octet_length(p)))
    return F.aes_encrypt(padded, c["k1"], F.lit("CBC"), F.lit("PKCS"), c["short_bin"]).substr(_i(17), _i(16))


def first_counter(tag: Column) -> Column:
    """The CTR start block (binary): the tag with bits 63 and 31 cleared.

    Those are the top bits of bytes 9 and 13, i.e. the first hex digit of each,
    where clearing the bit maps 8-F onto 0-7.
    """
    h = F.hex(tag)

    def clear(d: Column) -> Column:
        return F.translate(d, "89ABCDEF", "01234567")

    return F.unhex(F.concat(h.substr(_i(1), _i(16)), clear(h.substr(_i(17), _i(1))), h.substr(_i(18), _i(7)),
                            clear(h.substr(_i(25), _i(1))), h.substr(_i(26), _i(7))))


def _counters(tag: Column, nbytes: Column) -> Column:
    """CTR input blocks (binary) for ``nbytes`` of data."""
    return F.when(nbytes < 16, first_counter(tag)).otherwise(
        F.unhex(counter_blocks(F.hex(tag), nbytes * 2)))


def _word(h: Column) -> Column:
    return F.conv(h, 16, -10).try_cast("bigint")


def xor_short(data: Column, ks: Column) -> Column:
    """``data`` (under 16 bytes) XOR the first 16 bytes of ``ks``, as two 64-bit words."""
    n = F.octet_length(data)
    d = F.rpad(F.hex(data), 32, "0")
    k = F.hex(ks)
    words = [_hex64(_word(d.substr(_i(1 + 16 * i), _i(16))).bitwiseXOR(_word(k.substr(_i(1 + 16 * i), _i(16)))))
             for i in range(2)]
    return F.unhex(F.concat(*words).substr(_i(1), n * 2))


def _xor_data(data: Column, ks: Column) -> Column:
    """``data`` XOR the keystream ``ks`` (binary, at least as long)."""
    n = F.octet_length(data)
    return F.when(n < 16, xor_short(data, ks)).otherwise(F.unhex(xor_prefix(F.hex(data), F.hex(ks), n * 2)))


def _tag(c: Column, p: Column) -> Column:
    return F.when(F.octet_length(p) < 16, short_tag(c, p)).otherwise(F.unhex(s2v(c, F.hex(p))))


def _bound(fn, *args: Column) -> Column:
    """``fn`` applied to ``args`` bound as lambda variables: each is read once, and the
    body is evaluated by its own expression tree rather than inlined in generated code."""
    names = [f"a{i}" for i in range(len(args))]
    packed = F.array(F.struct(*[a.alias(n) for a, n in zip(args, names)]))
    return F.get(F.transform(packed, lambda r: fn(*[r[n] for n in names])), 0)


def _long_tag(h: Column, c: Column) -> Column:
    """S2V tag (binary) of a hex plaintext of 16 bytes or more under constants ``c``."""
    return F.unhex(long_tag(c, h))


def _xor_hex(d: Column, k: Column, n: Column) -> Column:
    """The first ``n`` bytes of ``d`` XOR ``k`` (both hex, ``k`` at least as long), as binary.

    Up to 16 bytes are two unrolled 64-bit words; longer values go word by word.
    Inputs should be plain columns: each is used several times.
    """
    d_p, k_p = F.rpad(d, 32, "0"), F.rpad(k, 32, "0")
    short = F.concat(*[_hex64(_word(d_p.substr(_i(1 + 16 * i), _i(16))).bitwiseXOR(
        _word(k_p.substr(_i(1 + 16 * i), _i(16))))) for i in range(2)])
    return F.unhex(F.when(n <= 16, short.substr(_i(1), n * 2)).otherwise(xor_prefix(d, k, n * 2)))


def encrypt_columns(df: DataFrame, jobs: list[tuple[Column, str, Column]]) -> DataFrame:
    """Add one column per ``(plaintext, output name, constants)``: pseudonyms as URL-safe base64.

    All jobs use one key (their constants differ only in the associated data).
    Each AES call in Spark sets up a new cipher, and that set-up, not the block
    work, is the cost, so one row's blocks share calls, which ECB allows because
    it encrypts each block on its own:

    * one call encrypts the S2V input block of every value under 16 bytes
      (identifiers, dates, postcodes, most names); a longer value adds its own
      CMAC chain;
    * one call encrypts the CTR counter blocks of every value, each value's
      keystream being its slice of the output.

    So a row costs two AES calls however many columns it has. Every
    intermediate (hex text, CMAC input, tag, counters, keystream slice) is its
    own column in a projection of its own, so the generated code reads it once
    and stays linear in the number of columns; no AES call is repeated and no
    scalar subquery sits inside a higher-order function. Null gives null.
    """
    tmp = [f"__siv{i}" for i in range(len(jobs))]

    def col(t: str, part: str) -> Column:
        return F.col(f"{t}_{part}")

    # Constants become columns once, so each is one subquery however often it is used.
    df = df.withColumns({f"{t}_c": c for (_, _, c), t in zip(jobs, tmp)})
    k1 = col(tmp[0], "c")["k1"]
    df = df.withColumns({"__siv_k2": col(tmp[0], "c")["k2"],
                         **{f"{t}_b": F.encode(p, "UTF-8") for (p, _, _), t in zip(jobs, tmp)}})
    df = df.withColumns({f"{t}_{s}": e for t in tmp for s, e in
                         (("h", F.hex(col(t, "b"))), ("n", F.octet_length(col(t, "b"))))})
    df = df.withColumns({f"{t}_s": F.coalesce(col(t, "n") < 16, F.lit(False)) for t in tmp})
    # Values under 16 bytes: one ECB call over every padded block XOR its label constant.
    df = df.withColumns({f"{t}_p": F.when(col(t, "s"), F.rpad(F.concat(col(t, "h"), F.lit("80")), 32, "0"))
                         for t in tmp})
    blocks = [F.coalesce(F.concat(*[_hex64(_w64(col(t, "p").substr(_i(1 + 16 * i), _i(16))).bitwiseXOR(
        col(t, "c")[f"short_w{i}"])) for i in range(2)]), F.lit(_ZERO_HEX)) for t in tmp]
    df = df.withColumn("__siv_tags", F.aes_encrypt(F.unhex(F.concat(*blocks)), k1, F.lit("ECB"), F.lit("PKCS")))
    df = df.drop(*[f"{t}_p" for t in tmp])
    # Longer values (rare: long names, free text): CMAC of the plaintext with its
    # last block XOR the label constant, evaluated as a lambda so this branch adds
    # little to the generated code of the common short path.
    df = df.withColumns({f"{t}_v": F.when(col(t, "s"), F.col("__siv_tags").substr(_i(16 * j + 1), _i(16))).when(
        col(t, "b").isNotNull(), _bound(_long_tag, col(t, "h"), col(t, "c")))
        for j, t in enumerate(tmp)})
    df = df.drop("__siv_tags", *[f"{t}_{s}" for t in tmp for s in "cs"])
    df = df.withColumns({f"{t}_k": F.coalesce(_counters(col(t, "v"), col(t, "n")), F.lit(bytearray()))
                         for t in tmp})
    df = df.withColumn("__siv_ks", F.aes_encrypt(F.concat(*[col(t, "k") for t in tmp]), F.col("__siv_k2"),
                                                 F.lit("ECB"), F.lit("PKCS")))
    ks, offset, slices = F.col("__siv_ks"), F.lit(0), {}
    for t in tmp:
        slices[f"{t}_ks"] = F.hex(ks.substr(offset + 1, F.octet_length(col(t, "k"))))
        offset = offset + F.octet_length(col(t, "k"))
    df = df.withColumns(slices).drop("__siv_ks", "__siv_k2", *[f"{t}_k" for t in tmp])
    df = df.withColumns({name: F.when(col(t, "b").isNotNull(), to_urlsafe_b64(
        F.concat(col(t, "v"), _xor_hex(col(t, "h"), col(t, "ks"), col(t, "n")))))
        for (_, name, _), t in zip(jobs, tmp)})
    return df.drop(*[f"{t}_{s}" for t in tmp for s in ("b", "h", "n", "v", "ks")])


def decrypt_column(df: DataFrame, pseudonym: Column, attempts: list[tuple[str, Column]],
                   plaintext: str, version: str) -> DataFrame:
    """Add ``plaintext`` and ``version``: the first of ``attempts`` (version, constants) whose tag verifies.

    A value that is not base64, is too short, was altered, or was made for
    another field fails every attempt and gives nulls.
    """
    t = "__sivd"
    raw = from_urlsafe_b64(pseudonym)
    df = df.withColumn(f"{t}_x", F.when(F.octet_length(raw) >= 16, raw))
    x = F.col(f"{t}_x")
    df = df.withColumns({f"{t}_v": x.substr(_i(1), _i(16)), f"{t}_c": x.substr(_i(17), _i(1 << 30))})
    tag, body = F.col(f"{t}_v"), F.col(f"{t}_c")
    df = df.withColumn(f"{t}_n", _counters(tag, F.octet_length(body)))
    tries = [f"{t}{i}" for i in range(len(attempts))]
    df = df.withColumns({f"{n}_c": c for (_, c), n in zip(attempts, tries)})
    attempts = [(v, F.col(f"{n}_c")) for (v, _), n in zip(attempts, tries)]
    df = df.withColumns({f"{n}_k": F.aes_encrypt(F.col(f"{t}_n"), c["k2"], F.lit("ECB"), F.lit("PKCS"))
                         for (_, c), n in zip(attempts, tries)})
    df = df.withColumns({f"{n}_p": _xor_data(body, F.col(f"{n}_k")) for n in tries})
    df = df.withColumns({f"{n}_ok": F.coalesce(_tag(c, F.col(f"{n}_p")) == tag, F.lit(False))
                         for (_, c), n in zip(attempts, tries)})
    plain = F.coalesce(*[F.when(F.col(f"{n}_ok"), F.col(f"{n}_p")) for n in tries])
    which = F.coalesce(*[F.when(F.col(f"{n}_ok"), F.lit(v)) for (v, _), n in zip(attempts, tries)])
    df = df.withColumns({plaintext: F.decode(plain, "UTF-8"), version: which})
    return df.drop(f"{t}_x", f"{t}_v", f"{t}_c", f"{t}_n", *[f"{n}_{s}" for n in tries for s in ("c", "k", "p", "ok")])


def to_urlsafe_b64(b: Column) -> Column:
    """URL-safe, padded base64 on one line."""
    return F.translate(F.regexp_replace(F.base64(b), r"[\r\n]", ""), "+/", "-_")


def from_urlsafe_b64(s: Column) -> Column:
    """Bytes of URL-safe base64 text; null when it is not base64."""
    return F.try_to_binary(F.translate(s, "-_", "+/"), F.lit("base64"))
