"""Pipelines write what they promise; feed CSV survives a write/read round trip."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkedcare.plans import jobs, pipelines
from linkedcare.sources.feeds import GP_FEED, read_feed_files, write_feed_files
from linkedcare.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark

RUN = dt.datetime(2025, 7, 1, 12, 0, 0)


def test_feed_csv_round_trip(spark, data_dir, tmp_path):
    lines = read_table(spark, f"{data_dir}/odd", "gp_feed")
    write_feed_files(lines, lines.select("feed_file"), GP_FEED, str(tmp_path / "out"),
                     preamble=["Complete results are available", ""])
    back = read_feed_files(spark, str(tmp_path / "out"), GP_FEED, glob="*")
    back = back.withColumn("feed_file", F.regexp_extract("feed_file", r"file=([^/]+)/", 1)).withColumn(
        "line_no", F.col("line_no") - 3)
    # Written files number lines consecutively, so compare each line's position within its file.
    order = Window.partitionBy("feed_file").orderBy("line_no", "row_id")
    orig = lines.withColumn("line_no", F.row_number().over(order).cast("bigint")).withColumn(
        "feed_file", F.element_at(F.split("feed_file", "/"), -1))
    cols = ["feed_file", "line_no", *GP_FEED.cells]
    # Nulls are written as empty cells, so compare with nulls read as empty text.
    norm = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in GP_FEED.cells else F.col(c) for c in cols]
    assert_same_rows(rows_of_spark(back.select(*norm)), rows_of_spark(orig.select(*norm)))


def test_conform_writes_every_file_with_header(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.01"
    counts = pipelines.conform_feed(spark, tables, str(tmp_path))
    files = {p.parent.name for p in (tmp_path / "conformed").rglob("part-*")}
    expected = {"file=" + r.feed_file.split("/")[-1] for r in counts.collect()}
    assert files == expected
    for part in (tmp_path / "conformed").rglob("part-*"):
        text = part.read_text().splitlines()
        if text:
            assert text[2].startswith("NHS Number,Given Name")


def test_cohort_files_sorted_and_distinct(spark, data_dir, tmp_path):
    members = pipelines.build_cohorts(spark, f"{data_dir}/sf0.01", str(tmp_path), jobs.key_ring(spark))
    for part in (tmp_path / "cohorts").rglob("part-*"):
        values = part.read_text().splitlines()
        assert values == sorted(set(values))
    assert members.count() == jobs.build_cohort_intersection(spark, f"{data_dir}/sf0.01").count()


def test_match_pipeline_appends_new_patients(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    results = pipelines.match_patients(spark, tables, str(tmp_path))
    index = pq.read_table(tmp_path / "patient_index").to_pandas()
    new = results.where("outcome = 'new'").count()
    assert len(index) == read_table(spark, tables, "patient_index").count() + new
    assert index["patient_id"].is_unique


def test_trace_request_has_all_columns(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.01"
    pipelines.prepare_trace_batch(spark, tables, str(tmp_path), RUN)
    header = next((tmp_path / "trace_request").glob("part-*")).read_text().splitlines()[0].split(",")
    assert len(header) == 23 and header[0] == "UNIQUE_REFERENCE" and header[-1] == "EMAIL_ADDRESS"
    status = pq.read_table(tmp_path / "trace_status").to_pandas()
    assert status["patient_id"].is_unique


def test_documents_pipeline_matches_job(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    got = pipelines.documents_to_bmi(spark, tables, str(tmp_path), RUN)
    want = jobs.documents_to_bmi(spark, tables)
    assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))
    assert (tmp_path / "pseudonymised" / "2025" / "07" / "01" / "raw").exists()


def test_files_of_one_name_stay_apart(spark, data_dir, tmp_path):
    lines = read_table(spark, f"{data_dir}/sf0.001", "gp_feed").limit(2).withColumn("n", F.row_number().over(Window.orderBy("row_id")))
    lines = lines.withColumn("feed_file", F.concat(F.lit("day"), "n", F.lit("/feed.csv")))
    write_feed_files(lines, lines.select("feed_file"), GP_FEED, str(tmp_path / "out"))
    parts = [p for p in (tmp_path / "out").rglob("part-*")]
    assert {p.parent.parent.name for p in parts} == {"folder=day1", "folder=day2"}
    assert all(len(p.read_text().splitlines()) == GP_FEED.preamble_lines + 2 for p in parts)


def test_pseudonymised_feed_lies_under_its_date(spark, data_dir, tmp_path):
    out = pipelines.pseudonymise_feed(spark, f"{data_dir}/sf0.001", str(tmp_path), RUN, jobs.key_ring(spark))
    raw = tmp_path / "pseudonymised/sft_feed/2025/07/01/raw"
    names = {p.parent.name for p in raw.rglob("part-*")}
    assert names == {"file=patient_20250701120000_" + r[0].split("/")[-1] for r in out.select("feed_file").distinct().collect()}
