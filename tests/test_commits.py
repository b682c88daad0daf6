"""Outputs that count once committed, and the jobs that rest on them: promotion of files, matching by batch."""

import datetime as dt
import hashlib
from pathlib import Path

import pytest

from linkedcare.operators import identity, intake
from linkedcare.plans import jobs
from linkedcare.sources.commits import CommitLog
from linkedcare.streaming import jobs as streams

EVENTS = "event_id bigint, event_time timestamp, object_key string, content binary"
LEDGER = intake.LEDGER_FIELDS


def test_only_committed_outputs_are_read(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert log.commits() == [] and log.read("rows", "id bigint").count() == 0
    log.write(spark.range(5), "rows")
    log.commit("a", {"rows": log.write(spark.range(3), "rows")}, inputs=["x"])
    log.commit("b", {"rows": log.write(spark.range(2), "rows")})
    log.commit("a", {"rows": log.write(spark.range(10, 11), "rows")})
    (tmp_path / "commits" / "0-cut.json").write_text('{"key": "c", "at": 1, "outp')
    assert sorted(r.id for r in log.read("rows", "id bigint").collect()) == [0, 1, 10]
    assert [c.key for c in log.commits()] == ["b", "a"]


def event(number: int, name: str, content: bytes, day: int = 1) -> tuple:
    return number, dt.datetime(2025, 1, day, 8, number), f"landing/reference/places/2025/01/0{day}/{name}", content


def stored(root: Path) -> dict[str, bytes]:
    return {str(p.relative_to(root / "store")): p.read_bytes() for p in (root / "store").rglob("*") if p.is_file() and p.suffix != ".crc"}


def test_promotion_copies_once_and_keeps_the_ledger(spark, tmp_path):
    first = [event(1, "a+b.csv", b"one"), event(2, "a+b.csv", b"two"), event(3, "a+b.csv", b"one"), event(4, "a+b.csv", b"one"),
             event(5, "c.csv", b""), event(6, "", b"x"), event(7, "known.csv", b"old")]
    known = ("reference/places", "known.csv", hashlib.sha256(b"old").hexdigest(), "silver_done", None, 5, None, None)
    ledger = spark.createDataFrame([known], LEDGER)

    def run(events: list) -> dict:
        return {r.event_id: r.outcome for r in intake.promote_files(spark.createDataFrame(events, EVENTS), ledger, str(tmp_path)).collect()}

    want = {1: "promoted", 2: "promoted", 3: "promoted", 4: "duplicate", 5: "rejected", 6: "skipped", 7: "duplicate"}
    assert run(first) == want
    assert stored(tmp_path) == {"bronze/reference/places/2025/01/01/a b.csv": b"one"}
    log = CommitLog(spark, str(tmp_path / "runs"))
    before = log.commits()
    assert run(first) == want and log.commits() == before
    assert run([*first, event(8, "a+b.csv", b"one", 2), event(9, "c.csv", b"new", 2)]) == want | {8: "duplicate", 9: "promoted"}
    assert stored(tmp_path)["bronze/reference/places/2025/01/02/c.csv"] == b"new"
    rows = {r.file_name: (r.checksum, r.status, r.rows_bronze) for r in intake.current_ledger(log, ledger).collect()}
    assert rows == {"a b.csv": (hashlib.sha256(b"one").hexdigest(), "bronze_done", None), "known.csv": (*known[2:4], 5),
                    "c.csv": (hashlib.sha256(b"new").hexdigest(), "bronze_done", None)}


def test_a_failed_promotion_leaves_the_ledger_and_is_repeated(spark, tmp_path, monkeypatch):
    events, ledger = spark.createDataFrame([event(1, "a.csv", b"one")], EVENTS), spark.createDataFrame([], LEDGER)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(intake, "ledger_after", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
        intake.promote_files(events, ledger, str(tmp_path))
    assert CommitLog(spark, str(tmp_path / "runs")).commits() == []
    assert [r.outcome for r in intake.promote_files(events, ledger, str(tmp_path)).collect()] == ["promoted"]


def test_matching_runs_batch_by_batch_and_resumes(spark, data_dir, tmp_path, monkeypatch):
    tables, run_dir, seen = f"{data_dir}/sf0.01", str(tmp_path), []
    match = identity.match_cleaned

    def fails_on_third(cleaned, index, **kwargs):
        seen.append(({r[0] for r in cleaned.select("batch_id").distinct().collect()}, index.count()))
        if len(seen) == 3:
            raise OSError("executor lost")
        return match(cleaned, index, **kwargs)

    monkeypatch.setattr(identity, "match_cleaned", fails_on_third)
    with pytest.raises(Exception, match="executor lost"):
        streams.stream_matching(spark, tables, run_dir, batches_at_once=1)
    got = streams.stream_matching(spark, tables, run_dir, batches_at_once=1)
    numbers = sorted({n for batch, _ in seen for n in batch})
    assert [batch for batch, _ in seen] == [{n} for n in numbers[:3] + numbers[2:]]
    sizes = [size for _, size in seen]
    assert sizes == sorted(sizes) and sizes[0] < sizes[-1]
    monkeypatch.undo()
    want = jobs.match_patients(spark, tables).select("request_id", "outcome", "matched")
    assert got.count() == want.count() and got.select(want.columns).exceptAll(want).isEmpty()
    ids = CommitLog(spark, run_dir).read("results", streams.MATCHED_FIELDS).where("outcome = 'new'").select("batch_id", "patient_ids").collect()
    by_batch = [sorted(r.patient_ids[0] for r in ids if r.batch_id == n) for n in numbers]
    assert sum(by_batch, []) == sorted({i for batch in by_batch for i in batch})


def test_streamed_arrivals_are_promoted_again_when_contents_change_back(spark, tmp_path):
    tables = tmp_path / "tables"
    spark.createDataFrame([], LEDGER).write.parquet(str(tables / "ingest_ledger.parquet"))
    for number, content in enumerate([b"A", b"B", b"A", b"A"], start=1):
        arrived = spark.createDataFrame([event(number, "a.csv", content)], EVENTS)
        arrived.coalesce(1).write.mode("append").parquet(str(tables / "landing_events.parquet"))
        got = streams.stream_file_intake(spark, str(tables), str(tmp_path / "run")).collect()
        assert [r.checksum for r in got] == [hashlib.sha256(content).hexdigest()]
    decisions = CommitLog(spark, str(tmp_path / "run")).read("decisions", "event_id bigint, outcome string")
    assert {r.event_id: r.outcome for r in decisions.collect()} == {1: "promoted", 2: "promoted", 3: "promoted", 4: "duplicate"}


def test_arrivals_that_waited_together_count_in_order_of_time(spark, tmp_path):
    tables = tmp_path / "tables"
    spark.createDataFrame([], LEDGER).write.parquet(str(tables / "ingest_ledger.parquet"))
    for number, content in enumerate([b"A", b"B", b"A", b"A"], start=1):
        spark.createDataFrame([event(number, "a.csv", content)], EVENTS).coalesce(1).write.mode("append").parquet(str(tables / "landing_events.parquet"))
    got = streams.stream_file_intake(spark, str(tables), str(tmp_path / "run")).collect()
    assert [r.checksum for r in got] == [hashlib.sha256(b"A").hexdigest()]
    log = CommitLog(spark, str(tmp_path / "run"))
    assert {r.event_id: r.outcome for r in log.read("decisions", "event_id bigint, outcome string").collect()} == {
        1: "promoted", 2: "promoted", 3: "promoted", 4: "duplicate"}
    assert len(log.commits()) == 1
