"""AES-SIV and HMAC built from Spark functions, checked against published vectors and Python."""

import hashlib
import hmac

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkedcare.functions import siv
from linkedcare.functions.hashing import HmacKey
from linkedcare.operators.pseudonyms import Pseudonymiser, audit_pseudonyms

KEY_V1 = b"0" * 32  # development keys, made up for the tests
KEY_V2 = b"1" * 32


def test_rfc5297_vector(spark):
    key = bytes.fromhex("fffefdfcfbfaf9f8f7f6f5f4f3f2f1f0f0f1f2f3f4f5f6f7f8f9fafbfcfdfeff")
    ad = bytes.fromhex("101112131415161718191a1b1c1d1e1f2021222324252627")
    c = siv.SivKey(spark, key).constants(ad)
    df = spark.createDataFrame([(bytes.fromhex("112233445566778899aabbccddee"),)], "p binary")
    df = df.withColumn("c", c).withColumn("v", siv._tag(F.col("c"), F.col("p")))
    df = df.withColumn("k", F.aes_encrypt(siv._counters(F.col("v"), F.octet_length("p")), F.col("c")["k2"],
                                          F.lit("ECB"), F.lit("PKCS")))
    out = df.select(F.hex(F.concat("v", siv._xor_data(F.col("p"), F.col("k"))))).first()[0]
    assert out == "85632D07C6E8F37F950ACD320A2ECC9340C02B9690C4DC04DAEF7F6AFE5C"


def test_known_pseudonym(spark):
    ps = Pseudonymiser(spark, {"v1": KEY_V1}, "v1")
    df = spark.createDataFrame([("9434765919",)], "nhs_number string")
    assert ps.pseudonymise(df, {"nhs_number": "nhs_number"}).first()[0] == "12YCBPkIDp65nb-yDu7MihC7rIVLCgebBhg="


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=25))
def test_round_trip_any_length(spark, values):
    ps = Pseudonymiser(spark, {"v1": KEY_V1, "v2": KEY_V2}, "v2")
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    enc = ps.pseudonymise(df, {"p": "given_name"}, version="v1", sources={"p": F.col("s")})
    back = ps.reidentify(enc, "p", "given_name", "plain", "ver").orderBy("i").collect()
    assert [r.plain for r in back] == values
    assert {r.ver for r in back} == {"v1"}


def test_deterministic_and_bound_to_field(spark):
    ps = Pseudonymiser(spark, {"v1": KEY_V1}, "v1")
    df = spark.createDataFrame([("943 476 5919",), ("9434765919",)], "s string")
    enc = ps.pseudonymise(df, {"a": "nhs_number", "b": "postcode"},
                          sources={"a": F.regexp_replace("s", " ", ""), "b": F.regexp_replace("s", " ", "")})
    rows = enc.collect()
    assert rows[0].a == rows[1].a and rows[0].a != rows[0].b
    wrong_field = ps.reidentify(enc, "b", "nhs_number", "plain", "ver").collect()
    assert all(r.plain is None and r.ver is None for r in wrong_field)


def test_tampered_values_fail(spark):
    ps = Pseudonymiser(spark, {"v1": KEY_V1}, "v1")
    good = "12YCBPkIDp65nb-yDu7MihC7rIVLCgebBhg="
    bad = good[:20] + ("A" if good[20] != "A" else "B") + good[21:]
    df = spark.createDataFrame([(good,), (bad,), ("not base64!",), ("",)], "p string")
    out = ps.reidentify(df, "p", "nhs_number", "plain", "ver").collect()
    assert out[0].plain == "9434765919" and out[0].ver == "v1"
    assert all(r.plain is None for r in out[1:])


def test_rotation_equals_direct_encryption(spark):
    ps = Pseudonymiser(spark, {"v1": KEY_V1, "v2": KEY_V2}, "v2")
    df = spark.createDataFrame([("9434765919",), ("a value longer than sixteen bytes",)], "s string")
    old = ps.pseudonymise(df, {"p": "nhs_number"}, version="v1", sources={"p": F.col("s")})
    rotated = ps.rotate(old, "p", "nhs_number", "q")
    direct = ps.pseudonymise(rotated, {"d": "nhs_number"}, version="v2", sources={"d": F.col("s")})
    assert all(r.q == r.d for r in direct.collect())


def test_key_not_in_plan(spark):
    ps = Pseudonymiser(spark, {"v1": b"K" * 32}, "v1")
    df = ps.pseudonymise(spark.createDataFrame([("x",)], "s string"), {"s": "f"})
    plan = df._jdf.queryExecution().toString()
    assert "KKKK" not in plan and (b"K" * 16).hex() not in plan.lower()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20), st.binary(min_size=1, max_size=80))
def test_hmac_matches_python(spark, messages, key):
    df = spark.createDataFrame([(m,) for m in messages], "m string")
    got = [r[0] for r in df.select(HmacKey(spark, key).hex_digest(F.col("m"))).collect()]
    assert got == [hmac.new(key, m.encode(), hashlib.sha256).hexdigest() for m in messages]


def test_audit_encrypts_each_identifier_once_per_key(spark):
    lines = spark.createDataFrame([("9434765919",), ("943 476 5919",), ("9999999999",)], "nhs_number string")
    other = lines.where("nhs_number = '9434765919'")
    audit = audit_pseudonyms(spark, Pseudonymiser(spark, {"v1": KEY_V1, "v2": KEY_V2}, "v2"), lines, other, "v1", "v2", b"master")
    plan = audit._jdf.queryExecution().optimizedPlan().toString().lower()
    # Three columns of pseudonyms at two calls each, and the longer chain for values of 16 bytes or more.
    assert plan.count("aesencrypt") <= 9
    assert audit.first().asDict() == {"identifiers": 2, "pseudonyms_v1": 2, "collisions": 0, "joinable_same_key": 2,
                                      "joinable_across_keys": 0, "joinable_master": 2}
