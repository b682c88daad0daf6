"""Runs through the layers: what they store, count and release. All people and archives are made up for the tests."""

import csv
import datetime as dt
import io
import zipfile

import pytest

from linkedcare.operators import canonical, deprivation, quality
from linkedcare.plans import feed_runs, jobs, pipelines
from linkedcare.sources.archives import read_archived_records
from linkedcare.sources.commits import CommitLog
from linkedcare.sources.feeds import GP_FEED

GOOD = {"nhs_number": "9434765919", "given_name": "Quenbyr", "family_name": "Zathfarne", "date_of_birth": "27-Jun-85", "postcode": "LS1 4AP",
        "sex": "Female", "address_line": "1 Nowhere", "height_cm": "170.456", "height_unit": "cm", "height_observation_time": "01-Jan-25"}


def gp_lines(spark, changes: list[dict]):
    cells = list(GP_FEED.cells)
    rows = [(k, change.get("file", "a/f.csv"), k + 4, dt.datetime(2025, 2, 1), *({**GOOD, **change}.get(c) for c in cells)) for k, change in enumerate(changes)]
    return spark.createDataFrame(rows, "row_id bigint, feed_file string, line_no bigint, received_at timestamp, " + ", ".join(f"{c} string" for c in cells))


@pytest.fixture(scope="module")
def members(spark):
    return spark.createDataFrame([("9434765919",)], "identifier string").persist()


def test_a_run_through_all_layers(spark, members, tmp_path):
    lines = gp_lines(spark, [{"sex": "Unknown"}, {"height_cm": "tall"}, {"nhs_number": "943 476 5919"}, {}, {"nhs_number": "9000000009"}, {"file": "b/f.csv"},
                             {"file": "c/f.csv", "nhs_number": "9000000009"}])
    log = CommitLog(spark, str(tmp_path))
    rows = feed_runs.canonical_from_gp_lines(lines, members, jobs.key_ring(spark), log, "monday").collect()
    assert {(r.feed_file, r.source_row_id, str(r.height_cm)) for r in rows} == {("a/f.csv", 2, "170.46"), ("b/f.csv", 5, "170.46")}
    assert len({r.nhs_number for r in rows}) == 1
    rejects = log.read("rejects", "row_id bigint, reason string").collect()
    assert {r.row_id: r.reason for r in rejects} == {0: "Invalid Gender", 1: "Invalid measurement"}
    counts = {r.feed_file: tuple(r[1:]) for r in log.read("counts", feed_runs.COUNT_FIELDS).collect()}
    assert counts == {"a/f.csv": (5, 4, 3, 2, 1), "b/f.csv": (1, 1, 1, 1, 1), "c/f.csv": (1, 0, 0, 0, 0)}
    stored = [spark.read.parquet(str(p)) for p in (tmp_path / "data").iterdir()]
    texts = {str(v) for df in stored for r in df.collect() for v in r}
    assert not texts & {"9434765919", "943 476 5919", "Quenbyr", "Zathfarne", "27-Jun-85", "LS1 4AP", "Female", "1 Nowhere"}
    feed_runs.canonical_from_gp_lines(lines.where("feed_file = 'b/f.csv'"), members, jobs.key_ring(spark), log, "tuesday")
    again = feed_runs.canonical_from_gp_lines(lines.where("feed_file = 'b/f.csv'"), members, jobs.key_ring(spark), log, "tuesday")
    assert again.count() == 3


def test_lines_of_a_large_file_are_written_by_several_tasks(spark, members, tmp_path):
    lines, size = gp_lines(spark, [{}] * 4000), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "16k")
    try:
        feed_runs.canonical_from_gp_lines(lines, members, jobs.key_ring(spark), CommitLog(spark, str(tmp_path)), "monday")
    finally:
        spark.conf.unset(size)
    assert len(list(tmp_path.glob("data/lines-*/feed_file=*/*.parquet"))) > 1


def test_repeated_lines_are_told_by_exact_cells_and_grouped_without_them(spark):
    same = {"given_name": "ab", "family_name": "c"}
    lines = gp_lines(spark, [same, same, {"given_name": "a", "family_name": "bc"}, {"given_name": None}, {"given_name": ""}, {"given_name": "-"}, {"given_name": None}])
    found = quality.repeated_lines(lines, GP_FEED)
    assert [tuple(r) for r in found.collect()] == [("a/f.csv", 7, 2)]
    moved = [line for line in quality.repeated_lines(lines, GP_FEED)._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert moved and not any("given_name" in line for line in moved)


def test_patients_are_resolved_with_little_shuffled(spark):
    hot = [{"file": f"{k % 3}/f.csv", "given_name": "quenbyr " if k else "Other"} for k in range(30)]
    odd = [{"nhs_number": v} for v in (None, "", "NULL", "9999999999", "999 999 9999", "9434765918", "943 476 5919")]
    lines = gp_lines(spark, [*hot, *odd, {"nhs_number": "4010232137", "sex": None}, {"nhs_number": "4010232137", "date_of_birth": "?"}])
    records = canonical.identity_records(lines.unionByName(lines), GP_FEED, jobs.AS_OF)
    found = canonical.resolve_patients(records)
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    # By file and identifier, then by identifier.
    assert sum("Exchange" in line for line in plan) == 2
    assert not any("height" in line or "sex" in line for line in plan if "partial_min" in line)
    born = dt.date(1985, 6, 27)
    assert {tuple(r) for r in found.collect()} == {("9434765919", "gp", 0, "Other", "Zathfarne", born, "LS1 4AP", 4, 3),
                                                   ("4010232137", "gp", 38, "Quenbyr", "Zathfarne", None, "LS1 4AP", 1, 0)}


def test_appending_leaves_earlier_files_alone(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    first = pipelines.canonicalise_feed(spark, tables, str(tmp_path), dt.datetime(2025, 7, 1)).count()
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    for _ in range(2):
        both = pipelines.canonicalise_feed(spark, tables, str(tmp_path), dt.datetime(2025, 7, 2))
        assert both.count() == 2 * first and {p: p.stat().st_mtime_ns for p in files} == files


def test_only_rows_after_the_last_seen_time_are_derived(spark, data_dir, tmp_path):
    ranges = spark.read.parquet(f"{data_dir}/sf0.001/observation_ranges.parquet")
    log, noon = CommitLog(spark, str(tmp_path)), dt.datetime(2025, 7, 1, 12)

    def run(*patients: tuple) -> dict:
        rows = [(p, dt.date(1980, 1, 1), None, None, None, None, 200.0, w, at, at.date()) for p, w, at in patients]
        refined = spark.createDataFrame(rows, "patient_id bigint, dob date, ethnicity_code string, ethnicity_code_system string, sex_code string, "
                                              "sex_code_system string, height_cm double, weight_kg double, updated_at timestamp, updated_on date")
        return {r.patient_id: float(r.bmi) for r in feed_runs.derive_changed(refined, ranges, log, jobs.AS_OF).collect()}

    assert run((1, 80.0, noon), (2, 100.0, noon - dt.timedelta(days=1))) == {1: 20.0, 2: 25.0}
    assert run((1, 120.0, noon), (2, 100.0, noon)) == {1: 20.0, 2: 25.0} and len(log.commits()) == 1
    assert run((1, 120.0, noon + dt.timedelta(seconds=1)), (2, 120.0, noon)) == {1: 30.0, 2: 25.0}


def archive(name: str, records: list[dict], ending: str = "\n") -> bytes:
    text, out = io.StringIO(), io.BytesIO()
    writer = csv.DictWriter(text, list(records[0]) if records else [], lineterminator=ending)
    if records:
        writer.writeheader()
        writer.writerows(records)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("read me.txt", "x")
        z.writestr(name, text.getvalue())
    return out.getvalue()


def test_deprivation_from_the_latest_readable_directory(spark):
    old = archive("d/p.csv", [{"pcd": "LS1 4AP", "area_code": "E1", "rank": "1", "place": "a, b"}, {"pcd": "M1  1AA", "area_code": "E2", "rank": "32844", "place": ""}])
    new = archive("d/p.csv", [{"rank": "n/a", "pcd": "ls14ap", "area_code": "E3"}, {"rank": "3285", "pcd": "B1  1AA", "area_code": "E4"},
                              {"rank": "3284", "pcd": "B1 1AA", "area_code": "E5"}], "\r\n")
    contents = [old, new, new[:len(new) // 2], archive("D/P.csv", [{"pcd": "M1 1AA"}]), archive("d/p.csv", []), None]
    rows = [(k, "d/p.csv", c) for k, c in enumerate(contents)]
    found = read_archived_records(spark.createDataFrame(rows, "archive_id int, member string, content binary"), ["pcd", "area_code", "rank"])
    problems = {r.archive_id: r.problem for r in found.where("problem is not null").collect()}
    assert problems == {2: "damaged archive", 3: "no such member", 4: "empty member", 5: "damaged archive"}
    patients = spark.createDataFrame([(1, "LS1 4AP"), (2, "M1 1AA"), (3, "B1 1AA"), (4, None), (5, "XX1 1XX")], "patient_id bigint, postcode string")
    records = found.where("problem is null").selectExpr("*", "archive_id as received_at")
    got = {r[0]: tuple(r[1:]) for r in deprivation.attach_deprivation(patients, records).collect()}
    assert got == {1: ("E3", None, None), 2: ("E2", 32844, 10), 3: ("E5", 3284, 1), 4: (None, None, None), 5: (None, None, None)}
