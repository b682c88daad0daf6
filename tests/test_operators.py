"""Operators on small rows built here (made up for the tests), checked by brute force."""

import datetime as dt
import hashlib
import itertools

from pyspark.sql import functions as F

from linkedcare.operators import identity, intake, terminology
from linkedcare.operators.topn import first_n_per_group

AS_OF = dt.date(2025, 7, 1)


def test_first_n_per_group_matches_sorting(spark):
    rows = [(g, i, (i * 7919) % 101) for g in ("hot", "a", "b") for i in range(300 if g == "hot" else 5)]
    df = spark.createDataFrame(rows, "g string, i int, o int")
    got = first_n_per_group(df, ["g"], ["o", "i"], F.lit(12), 12, "i", salts=8)
    got = sorted((r.g, r.i) for r in got.collect())
    expected = []
    for g, items in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        expected += [(g, r[1]) for r in sorted(items, key=lambda r: (r[2], r[1]))[:12]]
    assert got == sorted(expected)


def test_assign_new_ids_is_consecutive(spark):
    df = spark.createDataFrame([(k,) for k in (5, 3, 2_000_000, 9, 1_048_577)], "k long")
    got = {r.k: r.new_id for r in identity.assign_new_ids(df, "k", F.lit(100), bucket_size=1 << 20).collect()}
    assert got == {3: 101, 5: 102, 9: 103, 1_048_577: 104, 2_000_000: 105}


def test_assign_new_ids_takes_sparse_and_negative_ids(spark):
    keys = [-(1 << 62), -17, -3, 0, 2, 15, 16, 300, 1 << 40, (1 << 40) + 1, (1 << 62) + 1]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k long")
    got = {r.k: r.new_id for r in identity.assign_new_ids(df, "k", F.lit(0), bucket_size=16).collect()}
    assert got == {k: n for n, k in enumerate(keys, 1)}


def test_ancestors_of_long_chains_and_cycles(spark):
    rows = [("s", str(k), str(k + 1)) for k in range(150)] + [("t", "a", "b"), ("t", "b", "a"), ("t", "c", None)]
    found = terminology.code_ancestors(spark, spark.createDataFrame(rows, "code_system string, code string, parent_code string"))
    got = {tuple(r) for r in found.select("code_system", "code", "ancestor", "distance").collect()}
    expected = {("s", str(k), str(a), a - k) for k in range(150) for a in range(k, 151)}
    assert got == expected | {("t", "a", "a", 0), ("t", "a", "b", 1), ("t", "b", "b", 0), ("t", "b", "a", 1), ("t", "c", "c", 0)}


INDEX = [  # patient_id, nhs, given, family, dob, postcode, sex, verified (made up)
    (1, "9434765919", "Ann", "Lee", "1980-01-05", "SW1A 1AA", "female", True),
    (2, None, "Ann", "Lee", "1980-01-05", "SW1A 1AA", "female", True),
    (3, "4010232137", "Bob", "Ray", "1975-03-02", "LS6 1BS", "male", True),
    (4, "4010232137", "Bob", "Ray", None, "LS6 1BS", "male", True),
    (5, None, "Cat", "Day", "1990-09-09", "M1 1AA", "female", False),
    (6, None, "Twin", "Same", "2001-01-01", "B1 1AA", "male", True),
    (7, None, "Twin", "Same", "2001-01-01", "B1 1AA", "male", True),
]
REQUESTS = [  # request_id, nhs, dob, postcode, first, last, sex
    (10, "943 476 5919", "1980-01-05", None, None, None, None),
    (11, None, "1980-01-05", "sw1a1aa", "ANN", "lee", "Female"),
    (12, "4010232137", "1975-03-02", None, "bob", None, None),
    (13, None, "1990-09-09", "M1 1AA", "cat", "day", "female"),
    (14, None, "2001-01-01", "B11AA", "twin", "same", "male"),
    (15, "4010232138", "1975-03-02", None, None, None, None),
    (16, None, None, None, None, None, None),
    (17, None, "2099-01-01", "B1 1AA", "x", "y", "male"),
    (18, None, "2001-01-01", "B1 1AA", "new", "person", "male"),
    (19, None, "2001-01-01", "B1 1AA", "new", "person", "male"),
]


def _frames(spark):
    index = spark.createDataFrame(INDEX, "patient_id long, nhs_number string, given_name string, family_name string, "
                                         "date_of_birth string, postcode string, sex string, verified boolean")
    req = spark.createDataFrame(REQUESTS, "request_id long, nhs_number string, dob string, postcode string, "
                                          "first_name string, last_name string, sex string")
    return index, req


def brute_force_matches(spark):
    cleaned = identity.clean_requests(_frames(spark)[1], AS_OF).collect()
    out = {}
    for r in cleaned:
        fields = {"nhs_number": r.nhs_number, "date_of_birth": r.dob, "postcode": r.postcode,
                  "given_name": r.first_name, "family_name": r.last_name, "sex": r.sex}
        ok = (r.nhs_number and r.dob) or (r.dob and r.postcode and r.first_name and r.last_name and r.sex)
        ids = []
        if ok:
            for p in INDEX:
                row = dict(zip(["patient_id", "nhs_number", "given_name", "family_name", "date_of_birth", "postcode",
                                "sex", "verified"], p))
                if row["verified"] and all(v is None or row[k] == v for k, v in fields.items()):
                    ids.append(row["patient_id"])
        out[r.request_id] = sorted(ids)
    return out


def test_match_exact_against_brute_force(spark):
    index, req = _frames(spark)
    got = {r.request_id: list(r.matched) for r in identity.match_exact(req, index, AS_OF).collect()}
    assert got == brute_force_matches(spark)
    assert got[10] == [1] and got[14] == [6, 7] and got[13] == [] and got[16] == []


def test_match_plan_has_no_nested_loop_join(spark):
    index, req = _frames(spark)
    plan = identity.match_exact(req, index, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_match_patients_registers_newcomers(spark):
    index, req = _frames(spark)
    res, new_rows = identity.match_patients(req, index, AS_OF)
    res = {r.request_id: r for r in res.collect()}
    assert res[16].outcome == "unsearchable" and list(res[16].patient_ids) == []
    assert res[14].outcome == "multiple" and res[10].outcome == "single"
    # Request 13 matches only an unverified row, so it is new too; repeats get separate ids.
    assert [res[k].outcome for k in (13, 18, 19)] == ["new"] * 3
    assert [list(res[k].patient_ids) for k in (13, 18, 19)] == [[8], [9], [10]]
    assert sorted(r.patient_id for r in new_rows.collect()) == [8, 9, 10]
    summary = identity.match_summary(spark.createDataFrame(
        [(k, list(v.patient_ids)) for k, v in res.items()], "request_id long, patient_ids array<long>")).first()
    assert summary.total == len(REQUESTS) and summary.zero == 3


def test_ingest_outcomes_follow_event_order(spark):
    key = "landing/reference/onspd/2024/01/02/a.csv"
    events = [(1, dt.datetime(2024, 1, 1), key, b"A"), (2, dt.datetime(2024, 1, 2), key, b"B"),
              (3, dt.datetime(2024, 1, 3), key, b"A"), (4, dt.datetime(2024, 1, 4), key, b"A"),
              (5, dt.datetime(2024, 1, 5), "landing/ops/x/2024/01/02/a.csv", b"A"),
              (6, dt.datetime(2024, 1, 6), key.replace("a.csv", "b.csv"), b""),
              (7, dt.datetime(2024, 1, 7), key.replace("a.csv", "c+d.csv"), b"C")]
    ledger = [("reference/onspd", "c d.csv", hashlib.sha256(b"C").hexdigest(), "silver_done", None,
               dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1)),
              ("reference/onspd", "a.csv", hashlib.sha256(b"A").hexdigest(), "pending", None,
               dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1))]
    ev = spark.createDataFrame(events, "event_id long, event_time timestamp, object_key string, content binary")
    led = spark.createDataFrame(ledger, "dataset_key string, file_name string, checksum string, status string, "
                                        "rows_bronze int, ingested_at timestamp, created_at timestamp, updated_at timestamp")
    got = {r.event_id: r.outcome for r in intake.ingest_outcomes(ev, led).collect()}
    assert got == {1: "promoted", 2: "promoted", 3: "promoted", 4: "duplicate", 5: "skipped", 6: "rejected",
                   7: "duplicate"}


def test_apply_trace_results_actions(spark):
    index, _ = _frames(spark)
    # Made-up extra unverified rows: a copy of Ann without identifier, an unknown person, a new identifier.
    extra = spark.createDataFrame([
        (20, None, "Ann", "Lee", "1980-01-05", "SW1A 1AA", "female", False),
        (21, None, "Zed", "Nobody", "1999-09-09", "ZZ1 1ZZ", "male", False),
        (22, "9434765919", "Ann", "Lee", "1980-01-05", "SW1A 1AA", "female", False),
        (23, "0000000051", "New", "Person", "1970-01-01", "E1 1AA", "male", False),
        (24, "0000000051", "Not", "Traced", "1970-01-01", "E1 1AA", "male", False),
        (25, None, "New", "Person", "1970-01-01", "E1 1AA", "male", False)], index.schema)
    index = index.unionByName(extra)
    status = spark.createDataFrame([(p, dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1) if p != 24 else None)
                                    for p in (5, 20, 21, 22, 23, 24, 25)],
                                   "patient_id long, submitted_at timestamp, completed_at timestamp")
    # Made-up answers; the first one for 23 is overtaken, 24 and 25 are traced to the identifier that 23 gets.
    day = lambda n: dt.datetime(2025, 2, n)
    answers = spark.createDataFrame([
        (1, 5, day(1), "not_found", None), (2, 20, day(1), "found", "943 476 5919"), (3, 21, day(1), "ambiguous", None),
        (4, 22, day(1), "found", "9434765919"), (5, 23, day(1), "not_found", None), (6, 23, day(2), "found", "0000000051"),
        (7, 25, day(1), "found", "0000000051")],
        "response_id long, patient_id long, responded_at timestamp, result string, nhs_number string")
    actions, new_index = identity.apply_trace_results(index, identity.trace_answers(index, status, answers))
    got = {r.patient_id: (r.action, r.target_patient_id) for r in actions.collect()}
    assert got == {5: ("reject", None), 20: ("merge", 1), 21: ("reject", None), 22: ("merge", 1),
                   23: ("promote", 23), 25: ("merge", 23)}
    rows = {r.patient_id: r for r in new_index.collect()}
    assert 20 not in rows and 22 not in rows and rows[23].verified and not rows[24].verified


def test_child_centile_is_null_for_other_sexes(spark):
    from linkedcare.operators import clinical

    rows = spark.createDataFrame([(1, 1.0), (2, None), (3, -12.0), (4, 0.0)], "id int, z double")
    got = {r.id: r.p for r in rows.select("id", clinical.normal_cdf(F.col("z")).alias("p")).collect()}
    assert got[2] is None and got[3] == 0.0 and abs(got[4] - 0.5) < 1e-12 and abs(got[1] - 0.8413447460685429) < 1e-12


def test_extreme_measurements_are_left_out(spark):
    from linkedcare.operators import clinical

    rows = spark.createDataFrame([(1, 1e30), (2, -1000.0), (3, 999.994), (4, 1000.0), (5, None)], "id int, v double")
    got = {r.id: r.m for r in rows.select("id", clinical._measure(F.col("v")).alias("m")).collect()}
    assert {k: None if v is None else float(v) for k, v in got.items()} == {1: None, 2: None, 3: 999.99, 4: None, 5: None}


def test_special_category_codes_without_a_system_are_withheld(spark):
    from linkedcare.operators import terminology

    rows = spark.createDataFrame([(1, "s", "a"), (2, None, "a"), (3, None, None)], "id int, system string, code string")
    got = {r.id: (r.system, r.code, r.replaced) for r in terminology.replace_special_category(rows, "system", "code", "X", "urn:x").collect()}
    assert got == {1: ("urn:x", "X", True), 2: ("urn:x", "X", True), 3: (None, None, False)}


def test_land_files_stores_the_accepted_files(spark, tmp_path):
    day, later = dt.datetime(2025, 3, 4, 5), dt.datetime(2025, 3, 4, 6)
    rows = [(1, "onspd", "a.csv", day, b"old"), (2, "onspd", "a.csv", later, b"new"), (3, "onspd", "b.csv", day, b""), (4, " ", "c.csv", day, b"x"),
            (5, "onspd", "../d.csv", day, b"x"), (6, "imd_2019", "e f.csv", day, b"\x00\xff")]
    files = spark.createDataFrame(rows, "event_id int, source string, file_name string, ingested_at timestamp, content binary")
    got = {r.event_id: (r.landing_key, r.accepted) for r in intake.land_files(files, str(tmp_path)).collect()}
    a, e = "landing/reference/onspd/2025/03/04/a.csv", "landing/reference/imd_2019/2025/03/04/e f.csv"
    assert got == {1: (a, True), 2: (a, True), 3: (None, False), 4: (None, False), 5: (None, False), 6: (e, True)}
    stored = {str(p.relative_to(tmp_path / "files")): p.read_bytes() for p in (tmp_path / "files").rglob("*") if p.is_file()}
    assert stored == {a: b"new", e: b"\x00\xff"}
