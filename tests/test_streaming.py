"""Streams equal the batch jobs over the same tables, and a feed split into several arrivals."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from linkedcare.plans import jobs
from linkedcare.sources.commits import CommitLog
from linkedcare.streaming import jobs as streams
from tests.compare import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_feed_equals_batch(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    got = streams.stream_feed(spark, tables)
    want = jobs.canonicalise_gp_feed(spark, tables).select(*got.columns)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_stream_feed_over_separate_arrivals(spark, data_dir, tmp_path):
    table = pq.read_table(f"{data_dir}/sf0.001/gp_feed.parquet")
    files = sorted(set(table.column("feed_file").to_pylist()))
    for i, f in enumerate(files):
        part = table.filter(pc.equal(table.column("feed_file"), f))
        pq.write_table(part, tmp_path / f"gp_feed_{i:03d}.parquet")
    got = streams.stream_feed(spark, str(tmp_path), run_dir=str(tmp_path / "run"))
    want = jobs.canonicalise_gp_feed(spark, f"{data_dir}/sf0.001").select(*got.columns)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_small_files_that_wait_share_a_micro_batch(spark, tmp_path):
    lines = spark.createDataFrame([(n,) for n in range(6)], "row_id int")
    lines.repartition(6, "row_id").write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "lines.parquet"))
    seen = []
    for run, size in (("all", streams.BATCH_BYTES), ("each", 1)):
        stream = streams.table_stream(spark, str(tmp_path), "lines", size)
        streams._run(stream, lambda batch, _: seen.append(sorted(r.row_id for r in batch.collect())), str(tmp_path / run), run)
    assert seen[0] == list(range(6)) and sorted(seen[1:]) == [[n] for n in range(6)]


def test_small_request_batches_are_matched_together(spark, data_dir, tmp_path):
    got = streams.stream_matching(spark, f"{data_dir}/sf0.01", str(tmp_path))
    numbers = sorted(r[0] for r in got.select("batch_id").distinct().collect())
    record, = CommitLog(spark, str(tmp_path)).commits()
    assert [int(n) for n in record.inputs] == numbers and len(numbers) > 1


def test_stream_matching_equals_batch(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = streams.stream_matching(spark, tables).select("request_id", "outcome", "matched")
    want = jobs.match_patients(spark, tables).select("request_id", "outcome", "matched")
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_stream_documents_equal_batch(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = streams.stream_documents_to_bmi(spark, tables)
    want = jobs.documents_to_bmi(spark, tables).select(*got.columns)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_stream_intake_ledger_and_restart(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.01"
    run = str(tmp_path / "intake")
    first = rows_of_spark(streams.stream_file_intake(spark, tables, run_dir=run))
    again = rows_of_spark(streams.stream_file_intake(spark, tables, run_dir=run))
    assert_same_rows(again, first)
    batch = jobs.ingest_reference_files(spark, tables)
    promoted = {r.bronze_key for r in batch.where("outcome = 'promoted'").collect()}
    copied = {str(p.relative_to(tmp_path / "intake" / "store")) for p in (tmp_path / "intake" / "store").rglob("*")
              if p.is_file()}
    assert copied == promoted
