"""Terminology files, patient resolution and the feed's way to canonical rows, against plain-Python statements."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

from linkedcare.operators import terminology
from linkedcare.plans import jobs
from linkedcare.sources import terminology_files as loaders
from linkedcare.sources.documents import split_by_schema


def nested(depth):
    return {"code": f"d{depth}", "concept": [nested(depth - 1)]} if depth else {"code": "d0", "display": " Leaf "}


# Made up for the test: deep nesting, a code under two parents, a cycle, unknown codes, absent parts, no JSON.
MADE = [
    {"resourceType": "CodeSystem", "url": "u:a", "concept": [nested(12), {"code": "x", "concept": [{"code": "d0"}, {"code": "y"}]},
                                                             {"code": "y", "concept": [{"code": "x"}]}]},
    {"resourceType": "CodeSystem", "url": "u:empty"},
    {"resourceType": "ConceptMap", "url": "m", "group": [
        {"source": "s", "target": "t", "element": [{"code": "1"}, {"code": "2", "target": [{"code": "b"}, {"equivalence": "wider"}]}]},
        {"source": "s2", "element": [{"code": "3", "target": [{"code": "b"}, {"code": "b"}]}]}]},
    {"resourceType": "ValueSet", "url": "v", "compose": {"include": [
        {"system": "u:a", "concept": [{"code": "d3"}, {"code": "D3"}, {"code": "none"}]},
        {"system": "u:a", "filter": [{"property": "concept", "op": "is-a", "value": "x"}]}]}},
    {"resourceType": "ValueSet", "url": "whole", "compose": {"include": [{"system": "u:a"}, {"system": "u:none"}]}},
    {"resourceType": "ObservationDefinition", "id": "o", "code": {"coding": [{"system": "s", "code": "1"}, {"system": "s", "code": "1"}, {"code": "2"}]},
     "qualifiedInterval": [{"range": {"high": {"value": 5}}, "appliesTo": [{"coding": [{"code": "p"}, {"code": "q"}]}, {"coding": [{"code": "p"}]}]},
                           {"range": {"low": {"value": 5.5}}, "context": {"coding": [{"system": "c", "code": "k"}]}}]},
    {"resourceType": "ObservationDefinition", "code": {"coding": [{"code": "1"}]}},
]


@pytest.fixture(scope="module")
def resources(spark, data_dir):
    bodies = [json.dumps(r) for r in MADE] + ["[1]", '{"resourceType": "CodeSystem", "con', None]
    made = spark.createDataFrame([(10**6 + i, b) for i, b in enumerate(bodies)], "resource_id long, body string")
    given = spark.read.parquet(f"{data_dir}/sf0.01/terminology_resources.parquet").select("resource_id", "body")
    return given.unionByName(made).cache()


def parsed(resources, kind):
    for r in resources.collect():
        try:
            body = json.loads(r.body or "")
        except ValueError:
            continue
        if isinstance(body, dict) and body.get("resourceType") == kind:
            yield r.resource_id, body


def all_concepts(resources):
    def walk(concepts, parent, depth):
        for c in concepts:
            yield c["code"], c.get("display"), parent, depth
            yield from walk(c.get("concept", []), c["code"], depth + 1)

    return [(i, n, b["url"], *c) for i, b in parsed(resources, "CodeSystem") for n, c in enumerate(walk(b.get("concept", []), None, 0))]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_code_systems(resources):
    assert rows_of(loaders.load_code_systems(resources)) == sorted(all_concepts(resources), key=repr)


def test_concept_maps(resources):
    expected = []
    for i, body in parsed(resources, "ConceptMap"):
        targets = [(body["url"], g.get("source"), e.get("code"), g.get("target"), t.get("code"), t.get("equivalence"))
                   for g in body["group"] for e in g["element"] for t in e.get("target", [])]
        expected += [(i, n, *t) for n, t in enumerate(targets)]
    assert rows_of(loaders.load_concept_maps(resources)) == sorted(expected, key=repr)


def test_value_sets(spark, resources):
    below, known = defaultdict(set), defaultdict(set)
    for _, _, system, code, _, parent, _ in all_concepts(resources):
        known[system].add(code)
        below[system, parent].add(code)
    expected = set()
    for _, body in parsed(resources, "ValueSet"):
        for rule in body["compose"]["include"]:
            system = rule["system"]
            found = {c["code"] for c in rule.get("concept", [])} & known[system]
            for f in rule.get("filter", []):
                left = [f["value"]] if f["value"] in known[system] else []
                while left:
                    code = left.pop()
                    if code not in found or code == f["value"]:
                        left += below[system, code] - found - {f["value"]}
                    found.add(code)
            if "concept" not in rule and "filter" not in rule:
                found = known[system]
            expected |= {(body["url"], system, code) for code in found}
    closure = terminology.code_ancestors(spark, loaders.load_code_systems(resources))
    got = rows_of(terminology.expand_value_sets(loaders.load_value_set_rules(resources), closure))
    assert got == sorted(expected, key=repr)


def test_observation_definitions(resources):
    expected = []
    for i, body in parsed(resources, "ObservationDefinition"):
        if "id" not in body:
            continue
        unit = body.get("quantitativeDetails", {}).get("unit", {}).get("coding", [{}])[0].get("code")
        for system, code in dict.fromkeys((c.get("system"), c.get("code")) for c in body["code"]["coding"]):
            for n, interval in enumerate(body.get("qualifiedInterval") or [{}]):
                low, high = (interval.get("range", {}).get(end, {}).get("value") for end in ("low", "high"))
                category = interval.get("context", {}).get("coding", [{}])[0]
                applies = [c["code"] for a in interval["appliesTo"] for c in a["coding"]] if "appliesTo" in interval else None
                expected.append((i, system, code, n, body["id"], unit, low and float(low), high and float(high),
                                 category.get("system"), category.get("code"), applies))
    assert rows_of(loaders.load_observation_definitions(resources)) == sorted(expected, key=repr)


def test_unreadable_resources_are_listed(resources):
    got = {r.resource_id - 10**6: r.reason for r in loaders.unreadable_resources(resources).collect() if r.resource_id >= 10**6}
    assert got == {6: "observation definition without id", 7: "not a JSON object", 8: "not a JSON object", 9: "not a JSON object"}


def test_documents_split_by_schema(spark):
    seen = {"type": "t", "type_code_system": "s", "value": 1, "unit": "cm", "observation_time": "x"}
    bodies = [{"patient_id": 1, "dob": "é", "observations": [seen, seen], "more": 1}, {"patient_id": 2, "dob": ""},
              {"patient_id": "3", "dob": ""}, {"patient_id": 4}, {"patient_id": 5, "dob": "", "observations": [seen | {"value": "1"}]}, [6]]
    docs = spark.createDataFrame([(i, json.dumps(b)) for i, b in enumerate(bodies)] + [(6, "{"), (7, None)], "doc_id long, body string")
    fitting, others = split_by_schema(docs)
    item = ("t", "s", 1.0, "cm", "x")
    assert [(r.doc_id, r.patient_id, r.dob, [tuple(o) for o in r.observations]) for r in fitting.orderBy("doc_id").collect()] == [
        (0, 1, "é", [item, item]), (1, 2, "", [])]
    assert {r.doc_id: r.reason for r in others.collect()} == {
        2: "patient_id is not an integer", 3: "dob is not a string", 4: "observations do not fit", 5: "not an object", 6: "not JSON", 7: "not JSON"}


def valid_identifier(text):
    s = re.sub(r"\s", "", text or "")
    if not re.fullmatch("[0-9]{10}", s):
        return None
    check = 11 - sum(int(d) * w for d, w in zip(s, range(10, 1, -1))) % 11
    return s if int(s[9]) == (0 if check == 11 else check) and check != 10 else None


def short_date(text):
    if not re.fullmatch("[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}", text):
        return None
    try:
        day = dt.datetime.strptime(text[:-2] + "20" + text[-2:], "%d-%b-%Y").date()
    except ValueError:
        return None
    return day if day <= jobs.AS_OF else day.replace(year=day.year - 100)


def long_date(text):
    try:
        day = dt.date(*map(int, re.fullmatch("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text).groups()))
    except (AttributeError, ValueError):
        return None
    return day if day <= jobs.AS_OF else None


def postcode(text):
    s = re.sub(" ", "", text.strip()).upper()
    s = f"{s[:-3]} {s[-3:]}"
    return s if re.fullmatch("[A-Z]{1,2}[0-9]{1,2}[A-Z]? [0-9][A-Z]{2}", s) else None


def test_resolved_patients(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    records = defaultdict(list)
    for feed, job, read_date in (("gp", jobs.canonicalise_gp_feed, short_date), ("sft", jobs.canonicalise_sft_feed, long_date)):
        lines = {r.row_id: r for r in spark.read.parquet(f"{tables}/{feed}_feed.parquet").collect()}
        for r in job(spark, tables).collect():
            line, key = lines[r.source_row_id], valid_identifier(r.nhs_number)
            if key and key != "9999999999":
                fields = (r.given_name.strip().title(), r.family_name.strip().title(), read_date(r.date_of_birth), postcode(r.postcode))
                records[key].append(((line.received_at, feed, line.feed_file, line.line_no, line.row_id), fields))
    expected = []
    for key, found in records.items():
        source, fields = min(found, key=lambda r: r[0])
        expected.append((key, source[1], source[4], *fields, len(found), sum(f != fields for _, f in found)))
    assert rows_of(jobs.resolve_patients(spark, tables)) == sorted(expected, key=repr)


def test_feed_to_canonical(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    lines = {r.row_id: r for r in spark.read.parquet(f"{tables}/gp_feed.parquet").collect()}
    rejected = {r.row_id for r in jobs.validate_records(spark, tables).collect()}

    def measured(value, unit, date, wanted):
        if value in (None, "", "NULL", "null", "None"):
            return True
        return bool(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", value)) and float(value) < 1000 and unit == wanted and bool(
            date and short_date(date))

    first = {}
    for row_id in sorted(r.row_id for r in jobs.conform_gp_feed(spark, tables).collect()):
        r = lines[row_id]
        if row_id not in rejected and measured(r.height_cm, r.height_unit, r.height_observation_time, "cm") and measured(
                r.weight_kg, r.weight_unit, r.weight_observation_time, "kg"):
            key = r.feed_file, re.sub(r"\s", "", r.nhs_number)
            first[key] = min(first.get(key, (r.line_no, row_id)), (r.line_no, row_id))
    got = jobs.gp_feed_to_canonical(spark, tables)
    opened = jobs.key_ring(spark).reidentify(jobs.key_ring(spark).reidentify(got, "nhs_number", "nhs_number", "id", "v1"), "sex", "gender", "plain_sex", "v2")
    assert {((r.feed_file, r.id), r.source_row_id, r.plain_sex) for r in opened.collect()} == {
        (key, row_id, lines[row_id].sex) for key, (_, row_id) in first.items()}


def test_malformed_and_very_large_resources(spark):
    """Made-up resources: misplaced values cost only themselves, and size costs nothing."""
    large = {"resourceType": "CodeSystem", "url": "u", "concept": [{"code": str(k), "display": "d" * 400} for k in range(60_000)]}
    bodies = [json.dumps(b) for b in (
        large, {"resourceType": "CodeSystem", "url": "u", "concept": {"code": "x"}},
        {"resourceType": "CodeSystem", "url": 5, "concept": [{"code": 7, "display": ["x"], "concept": {}}, "x", {"code": "\ud800"}]},
        {"resourceType": "ConceptMap", "url": "m", "group": [{"element": [{"code": "a", "target": [{"code": "b"}, 3]}]}, None]},
        {"resourceType": "ValueSet", "url": "v", "compose": {"include": [{"system": "u", "concept": [{"code": "1"}, {"code": "none"}]}]}})]
    rows = spark.createDataFrame([*enumerate(bodies), (5, "[" * 100_000), (6, None)], "resource_id bigint, body string")
    concepts = loaders.load_code_systems(rows)
    assert {r.resource_id: r["count"] for r in concepts.groupBy("resource_id").count().collect()} == {0: 60_000, 2: 2}
    assert [tuple(r) for r in concepts.where("resource_id = 2").collect()] == [(2, 0, "5", "7", None, None, 0), (2, 1, "5", "?", None, None, 0)]
    assert [r.target_code for r in loaders.load_concept_maps(rows).collect()] == ["b"]
    problems = {r.resource_id: r.reason for r in loaders.unreadable_resources(rows).collect()}
    assert problems == {1: "concept is no list of objects", 2: "concept is no list of objects", 3: "group is no list of objects",
                        5: "not a JSON object", 6: "not a JSON object"}
    unknown = loaders.unknown_codes(loaders.load_value_set_rules(rows), concepts).collect()
    assert [(r.value_set, r.kind, r.code) for r in unknown] == [("v", "code", "none")]
