"""Documents to refined patients and BMI against a plain-Python statement of the same rules."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from linkedcare.operators import clinical
from linkedcare.plans import jobs
from linkedcare.sources.tables import read_table

SNOMED, LOINC = "http://snomed.info/sct", "http://loinc.org"
HEIGHT, WEIGHT = "50373000", "27113001"
CENTIMETRES = {"in": 2.54, "inches": 2.54, "[in_i]": 2.54, "cm": 1, "m": 100, "mm": 0.1}
KILOGRAMS = {"lb": 0.45359237, "lbs": 0.45359237, "[lb_av]": 0.45359237, "kg": 1, "g": 0.001}


def fits(body: str) -> dict | None:
    try:
        d = json.loads(body)
    except ValueError:
        return None
    number = (int, float)
    if not isinstance(d, dict) or type(d.get("patient_id")) is not int or not isinstance(d.get("dob"), str):
        return None
    observed = d.get("observations", [])
    texts = ("type", "type_code_system", "unit", "observation_time")
    whole = isinstance(observed, list) and all(
        isinstance(o, dict) and all(isinstance(o.get(t), str) for t in texts) and type(o.get("value")) in number for o in observed)
    return d if whole else None


def measured(document: dict, code: str, units: dict, mapping: dict) -> Decimal | None:
    last = None
    for o in document.get("observations", []):
        own = o["type"] if o["type_code_system"] == SNOMED else mapping.get(o["type"]) if o["type_code_system"] == LOINC else None
        if own == code and o["unit"] in units:
            last = o["value"] * units[o["unit"]]
    if last is None:
        return None
    rounded = Decimal(repr(last)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if rounded < 1000 else None


def birth_date(text: str) -> dt.date | None:
    parts = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
    try:
        return dt.date(*map(int, parts.groups())) if parts else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def plain(spark, data_dir) -> dict:
    maps = read_table(spark, f"{data_dir}/odd", "concept_maps").where("map_id = 'map/loinc-to-snomed'").orderBy("ordinal").collect()
    mapping = {m.source_code: m.target_code if m.target_system == SNOMED else None for m in maps if m.source_system == LOINC}
    latest: dict = {}
    for r in read_table(spark, f"{data_dir}/odd", "patient_documents").collect():
        document = fits(r.body)
        if document:
            patient, order = document["patient_id"], (r.received_at, r.doc_id)
            if patient not in latest or order > latest[patient][0]:
                latest[patient] = order, document
    return {p: (birth_date(d["dob"]), measured(d, HEIGHT, CENTIMETRES, mapping), measured(d, WEIGHT, KILOGRAMS, mapping))
            for p, (_, d) in latest.items()}


def test_refined_patients(spark, data_dir, plain):
    got = jobs.refine_patients(spark, f"{data_dir}/odd").collect()
    assert len(got) == len(plain)
    close = lambda a, b: (a is None) == (b is None) and (a is None or abs(a - b) <= Decimal("0.01"))  # halves may round either way
    wrong = [r for r in got if r.dob != plain[r.patient_id][0] or not close(r.height_cm, plain[r.patient_id][1]) or not close(r.weight_kg, plain[r.patient_id][2])]
    assert not wrong


def test_adult_categories(spark, data_dir, plain):
    tables, as_of = f"{data_dir}/odd", dt.date(2025, 7, 1)
    ranges = sorted({(r.ordinal, r.low, r.high, r.category_code, r.applies_system, tuple(r.applies_codes or ())) for r in read_table(
        spark, tables, "observation_ranges").where("definition_id = 'adult-bmi-clinical'").collect()}, key=lambda r: r[0])
    refined = {r.patient_id: r for r in jobs.refine_patients(spark, tables).collect()}
    want = {}
    for p, r in refined.items():
        if r.dob and r.height_cm and r.weight_kg and as_of.year - r.dob.year - ((as_of.month, as_of.day) < (r.dob.month, r.dob.day)) >= 18:
            bmi = float(r.weight_kg) / (float(r.height_cm) / 100) ** 2
            want[p] = next((code for _, low, high, code, system, codes in ranges if (low is None or low <= bmi) and (high is None or bmi <= high)
                            and system == r.ethnicity_code_system and r.ethnicity_code in codes), None)
    assert {r.patient_id: r.category for r in jobs.classify_adult_bmi(spark, tables).collect()} == want


def test_growth_tables_are_interpolated(spark):
    rows = [("m", 5.0, -1.0, 15.0, 0.08), ("m", 6.0, -2.0, 16.0, 0.10), ("m", 18.0, 1.0, 22.0, 0.12), ("f", 5.0, 0.0, 14.0, 0.09)]
    lms = clinical.table_lms(spark.createDataFrame(rows, "sex_code string, age double, l double, m double, s double"))
    asked = [("m", 5.0), ("m", 5.25), ("m", 18.0), ("m", 4.99), ("m", 18.01), ("f", 5.0), ("x", 5.0), (None, 5.0), ("m", None)]
    cases = spark.createDataFrame([(k, *a) for k, a in enumerate(asked)], "k int, sex string, age double")
    got = [tuple(r) for r in cases.select("k", F.array(*lms(F.col("sex"), F.col("age"))).alias("p")).orderBy("k").select("p").collect()]
    want = [(-1.0, 15.0, 0.08), (-1.25, 15.25, 0.085), (1.0, 22.0, 0.12), None, None, (0.0, 14.0, 0.09), None, None, None]
    for (found,), expected in zip(got, want):
        assert found == [None] * 3 if expected is None else found == pytest.approx(expected)
