"""Probabilistic linkage: candidate pairs and chance agreement against enumeration of all pairs.

Rows are made up for the tests; they include a hot block (many index rows with
one birth date and family name), nulls, names without letters and repeated requests.
"""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from linkedcare.operators import identity, linkage

AS_OF = dt.date(2025, 7, 1)

INDEX = [  # patient_id, nhs, given, family, dob, postcode, sex, verified (made up)
    (1, "9434765919", "Ann", "Lee", "1980-01-05", "SW1A 1AA", "female", True),
    (2, "4010232137", "Bob", "Ray", "1975-03-02", "LS6 1BS", "male", True),
    (3, None, "Cat", "Day", "1990-09-09", "M1 1AA", "female", True),
    (4, None, "Catherine", "Dey", "1990-09-19", "M1 2AB", "female", True),
    (5, None, "-", "Lee", "1980-01-05", "SW1A 2BB", None, True),
    (6, None, "Zed", "Unverified", "1980-01-05", "SW1A 1AA", "male", False),
] + [(100 + i, None, f"Given{chr(65 + i % 26)}", "Smith", "2000-02-02", f"B{i % 9 + 1} 1AA", "male", True)
     for i in range(40)]
REQUESTS = [  # request_id, nhs, dob, postcode, first, last, sex (made up)
    (10, "943 476 5919", "1980-01-05", None, None, None, None),
    (11, None, "1980-1-5", "sw1a1aa", "ANN", "lee", "Female"),
    (12, "4010232137", "1975-03-02", "LS6 1BS", "robert", "ray", "male"),
    (13, None, "1990-09-09", "M1 1AA", "kat", "day", "female"),
    (14, None, "2000-02-02", "B3 1AA", "givenc", "smyth", "male"),
    (15, None, "2000-02-02", None, None, "Smith", None),
    (16, None, None, None, None, None, None),
    (17, None, "1980-01-05", None, "-", "lee", None),
    (18, None, "1990-09-09", "M1 1AA", "kat", "day", "female"),
    (19, "4010232138", "2099-01-01", "ZZ1 1ZZ", "x", "y", "male"),
]


def _tables(spark):
    index = spark.createDataFrame(INDEX, "patient_id long, nhs_number string, given_name string, family_name string, "
                                         "date_of_birth string, postcode string, sex string, verified boolean")
    req = spark.createDataFrame(REQUESTS, "request_id long, nhs_number string, dob string, postcode string, "
                                          "first_name string, last_name string, sex string")
    return req, index


def _frames(spark):
    req, index = _tables(spark)
    return linkage.request_records(req, AS_OF), linkage.index_records(index)


def _keys(df):
    return {r.rec_id: r.asDict() for r in linkage.with_level_keys(df).collect()}


def _first_rule(a, b):
    for name, parts in linkage.BLOCKING_RULES:
        ks = [f"k_{f}_{lv}" for f, lv in parts]
        if all(a[k] is not None and a[k] == b[k] for k in ks):
            return name
    return None


def test_candidate_pairs_are_the_first_rule_of_every_blocked_pair(spark):
    left, right = _frames(spark)
    got = [(r.rule, r.l_rec_id, r.r_rec_id) for r in linkage.candidate_pairs(left, right).collect()]
    assert len(got) == len(set(got)), "a pair came out twice"
    lk, rk = _keys(left), _keys(right)
    expected = set()
    for (i, a), (j, b) in itertools.product(lk.items(), rk.items()):
        rule = _first_rule(a, b)
        if rule:
            expected.add((rule, i, j))
    assert set(got) == expected
    assert {r[2] for r in got} <= {p[0] for p in INDEX if p[7]}, "only verified patients are candidates"


def _level(comp, a, b):
    if a[f"k_{comp.field}_0"] is None or b[f"k_{comp.field}_0"] is None:
        return -1
    for j in range(len(comp.levels)):
        if a[f"k_{comp.field}_{j}"] == b[f"k_{comp.field}_{j}"]:
            return j
    return len(comp.levels)


def test_chance_agreement_equals_all_pairs_enumeration(spark):
    left, right = _frames(spark)
    lk, rk = _keys(left), _keys(right)
    compared = linkage.compare_pairs(linkage.candidate_pairs(left, right))
    got = {(r.field, r.level): r.u for r in linkage.linkage_weights(left, right, compared).collect()}
    for comp in linkage.COMPARISONS:
        levels = [_level(comp, a, b) for a, b in itertools.product(lk.values(), rk.values())]
        compared_pairs = [x for x in levels if x >= 0]
        for j in range(len(comp.levels) + 1):
            share = sum(1 for x in compared_pairs if x == j) / len(compared_pairs)
            assert got[(comp.field, j)] == pytest.approx(max(share, 1e-12), abs=1e-12), (comp.field, j)


def test_comparison_levels_match_enumeration(spark):
    left, right = _frames(spark)
    lk, rk = _keys(left), _keys(right)
    rows = linkage.compare_pairs(linkage.candidate_pairs(left, right)).collect()
    assert rows
    for r in rows:
        for comp in linkage.COMPARISONS:
            assert r[f"gamma_{comp.field}"] == _level(comp, lk[r.l_rec_id], rk[r.r_rec_id])


def test_hot_block_keeps_every_pair(spark):
    left, right = _frames(spark)
    pairs = linkage.candidate_pairs(left, right).where(F.col("l_rec_id") == 15).collect()
    assert len(pairs) == 40  # every Smith born 2000-02-02, none dropped or capped


def test_held_out_accuracy_on_feed_tables(spark, data_dir):
    """Requests with a unique exact match are scored without their identifier.

    Weights are learned from the other half of the requests (split by a hash
    of the id), which keep their identifiers; the held-out half must find the
    patient the exact match found.
    """
    req = spark.read.parquet(f"{data_dir}/sf0.01/match_requests.parquet")
    index = spark.read.parquet(f"{data_dir}/sf0.01/patient_index.parquet")
    truth = (identity.match_exact(req, index, AS_OF).where(F.size("matched") == 1)
             .select("request_id", F.col("matched")[0].alias("truth")))
    held_out = F.pmod(F.xxhash64("request_id"), F.lit(2)) == 0
    blinded = req.withColumn("nhs_number", F.when(held_out, F.lit(None)).otherwise(F.col("nhs_number")))
    best = linkage.best_links(linkage.match_probabilistic(blinded, index, AS_OF, threshold=0.5))
    scored = truth.where(F.pmod(F.xxhash64("request_id"), F.lit(2)) == 0).join(best, "request_id", "left")
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("patient_id") == F.col("truth")).alias("hit")).first()
    assert row.n > 100
    assert row.hit / row.n >= 0.95, row


def test_large_blocks_lose_no_pair(spark, monkeypatch):
    """Made-up blocks: one of 70 x 50 records, one small, one with a single side."""
    left = spark.createDataFrame([(k, 0, "hot") for k in range(70)] + [(100, 0, "b"), (101, 1, "b"), (102, 0, "alone")], "l_rec_id int, _rule int, _key string")
    right = spark.createDataFrame([(k, 0, "hot") for k in range(50)] + [(200, 0, "b"), (201, 1, "b")], "r_rec_id int, _rule int, _key string")
    monkeypatch.setattr(linkage, "BLOCK_ROWS", 8)
    got = sorted((r._rule, r._key, r.l_rec_id, r.r_rec_id) for r in linkage._meet(left, right).collect())
    assert got == sorted([(0, "hot", a, b) for a in range(70) for b in range(50)] + [(0, "b", 100, 200), (1, "b", 101, 201)])


def test_scoring_reads_stored_pairs(spark):
    files = linkage.match_probabilistic(*_tables(spark), AS_OF).inputFiles()
    assert files and all("linkage-pairs" in f for f in files)
