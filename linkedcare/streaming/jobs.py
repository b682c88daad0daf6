"""Streaming jobs over a folder of Parquet tables.

Each job reads one table as a file stream (a new file in the folder is a new
arrival, taken in modification order; a micro-batch holds as many waiting files
as make up ``BATCH_BYTES``), processes each micro-batch with the batch operators in
``foreachBatch``, checkpoints progress, and commits its outputs under the batch id.
A run ends when it has handled all that has arrived, and returns the resulting
table. Checkpoints and outputs live in ``run_dir``: a scheduled job passes the
same folder each time and goes on where its last run ended. Without it a run
starts anew, in a folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.operators import canonical, clinical, identity, intake
from linkedcare.session import fresh_folder
from linkedcare.sources.commits import CommitLog
from linkedcare.sources.feeds import GP_FEED
from linkedcare.sources.tables import read_table
from linkedcare.streaming import ledger
from linkedcare.streaming.files import copy_to_store
from linkedcare.streaming.sequence import numbered_pieces

AS_OF = dt.date(2025, 7, 1)
#: Waiting files of this size in all make a micro-batch. Each has its own jobs and commit, which small files share this way.
BATCH_BYTES = 1 << 30


def arrived(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All that has arrived of a table so far: the files, or folders of files, named ``<name>*.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")


def table_stream(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The files that :func:`arrived` reads as a stream of arrivals."""
    return (spark.readStream.schema(arrived(spark, tables_dir, name).schema)
            .option("maxBytesPerTrigger", batch_bytes).parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet"))


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_to_end(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Run micro-batch after micro-batch until the source has nothing more."""
    query = stream.writeStream.queryName(name).foreachBatch(handler).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def stream_feed(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """GP feed files as they arrive, each once, into canonical patient rows.

    Each micro-batch canonicalises its files (first valid line per identifier
    per file) and commits them under its batch id. The table is read back with
    the same rule, so a file split across arrivals still yields one row per key.
    """
    run_dir = run_dir or fresh_folder(spark, "stream-feed")
    log = CommitLog(spark, run_dir)

    def canonical_rows(lines: DataFrame) -> DataFrame:
        return canonical.canonicalise(lines, GP_FEED, lineage=("line_no",)).withColumnRenamed("line_no", "_line")

    stream = table_stream(spark, tables_dir, "gp_feed")
    _run(stream, lambda batch, batch_id: log.commit(f"batch {batch_id}", {"canonical": log.write(canonical_rows(batch), "canonical")}),
         f"{run_dir}/checkpoint", "stream_feed")
    rows = log.read("canonical", canonical_rows(spark.createDataFrame([], stream.schema)).schema)
    cols = ["given_name", "family_name", "date_of_birth", "postcode", "sex", "height_cm", "weight_kg", "source_row_id"]
    kept = rows.groupBy("feed_file", "nhs_number").agg(
        F.min_by(F.struct(*cols), F.struct("_line", "source_row_id")).alias("r"))
    return kept.select("feed_file", "nhs_number", "r.*")


def stream_file_intake(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Reference-file arrivals promoted to bronze once per content; returns the ledger.

    What each file holds as done is keyed state of the stream, so a batch costs as much as it has arrivals.
    Promoted files are copied to ``<run_dir>/store/bronze/...`` before the batch's decisions are committed. The
    ledger follows from the initial one and all decisions.
    """
    run_dir = run_dir or fresh_folder(spark, "stream-intake")
    log = CommitLog(spark, run_dir)
    initial = read_table(spark, tables_dir, "ingest_ledger")
    stream = table_stream(spark, tables_dir, "landing_events")
    arrivals = (intake.parse_landing_paths(stream).where(F.col("is_reference") & (F.length("content") > 0))
                .select("event_id", "dataset_key", "file_name", "bronze_key", F.sha2("content", 256).alias("checksum"), "event_time"))

    def handle(decisions: DataFrame, batch_id: int) -> None:
        written = log.write(decisions, "decisions")
        promoted = spark.read.schema(ledger.DECISION_FIELDS).parquet(written).where("outcome = 'promoted'")
        last = promoted.groupBy("bronze_key").agg(F.max_by("event_id", F.struct("event_time", "event_id")).alias("event_id"))
        events = arrived(spark, tables_dir, "landing_events")
        copies = copy_to_store(last.join(events.select("event_id", "content"), "event_id"), "bronze_key", "content", f"{run_dir}/store")
        log.commit(f"batch {batch_id}", {"decisions": written, "copies": log.write(copies, "copies")})

    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, ledger.ROCKSDB)
    try:
        _run(ledger.decide(arrivals, intake.done_checksums(initial)), handle, f"{run_dir}/checkpoint", "stream_file_intake")
    finally:
        spark.conf.set(provider, before)
    after = intake.ledger_after(initial, log.read("decisions", ledger.DECISION_FIELDS))
    return after.select("dataset_key", "file_name", "checksum", "status", "ingested_at")


INDEX_FIELDS = ("patient_id bigint, nhs_number string, date_of_birth string, postcode string, given_name string, "
                "family_name string, sex string, verified boolean")
MATCHED_FIELDS = "request_id bigint, batch_id bigint, outcome string, matched array<bigint>, patient_ids array<bigint>"


#: Requests that a micro-batch of matching holds if each request batch is of average size.
REQUESTS_AT_ONCE = 1_000_000


def stream_matching(spark: SparkSession, tables_dir: str, run_dir: str | None = None, batches_at_once: int | None = None) -> DataFrame:
    """Request batches matched in order of ``batch_id`` against an index that grows with each batch's newcomers.

    A micro-batch takes the next ``batches_at_once`` batches, by default as many as hold about ``REQUESTS_AT_ONCE``
    requests, since each micro-batch reads the whole index. How many makes no difference to the matches, as
    newcomers are unverified and never match; with 1 each batch is committed on its own. Its results and newcomers count once both are
    written. A run ends when all batches that the table held at its start are done; the next run with the same
    ``run_dir`` goes on at the first unfinished one. New ids are greater than all earlier ones.
    """
    run_dir = run_dir or fresh_folder(spark, "stream-matching")
    log = CommitLog(spark, run_dir)
    requests = read_table(spark, tables_dir, "match_requests")
    index = read_table(spark, tables_dir, "patient_index").select(*[f.split()[0] for f in INDEX_FIELDS.split(", ")])
    # One record lists all batches of a micro-batch; records without a list are named by their only batch.
    done = {int(n) for c in log.commits() for n in c.inputs or [c.key]}
    sizes = {n: size for n, size in requests.groupBy("batch_id").count().collect() if n not in done}
    waiting = list(sizes)
    batches_at_once = batches_at_once or max(1, REQUESTS_AT_ONCE * len(sizes) // max(1, sum(sizes.values())))

    def handle(numbers: DataFrame, _: int) -> None:
        due = sorted(r.number for r in numbers.collect())
        if not due:
            return
        # The numbers stand only in the small first step, so that all batches share the generated code of the others.
        raw = requests.where(F.col("batch_id").isin(due)).persist()
        batch = identity.clean_requests(raw, AS_OF).persist()
        results, _ = identity.match_cleaned(batch, index.unionByName(log.read("newcomers", INDEX_FIELDS)), order="request_id")
        written = log.write(results.select(*[f.split()[0] for f in MATCHED_FIELDS.split(", ")], *identity.FIELD_MAP), "results")
        # Newcomers come from the written results, so that both have the same ids even if a task runs twice.
        added = spark.read.parquet(written).where("outcome = 'new'").select(
            F.col("patient_ids")[0].alias("patient_id"), *[F.col(r).alias(i) for r, i in identity.FIELD_MAP.items()], F.lit(False).alias("verified"))
        outputs = {"results": written, "newcomers": log.write(added, "newcomers")}
        batch.unpersist()
        raw.unpersist()
        log.commit(str(due[-1]), outputs, inputs=[str(number) for number in due])

    if waiting:
        _run_to_end(numbered_pieces(spark, waiting, batches_at_once), handle, f"{run_dir}/checkpoint", "stream_matching")
    return log.read("results", MATCHED_FIELDS).select("request_id", "batch_id", "outcome", "matched")


BMI_FIELDS = ("patient_id bigint, bmi decimal(5,2), bmi_category string, bmi_calculation_time timestamp, "
              "received_at timestamp, doc_id bigint")


def stream_documents_to_bmi(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Derived BMI rows kept current as documents arrive; the latest valid document per patient wins.

    Each batch writes one row for every patient it holds. Of a patient's rows the one from the latest
    document counts, whichever batch brought it, so batches rewrite nothing.
    """
    run_dir = run_dir or fresh_folder(spark, "stream-bmi")
    log = CommitLog(spark, run_dir)
    maps = read_table(spark, tables_dir, "concept_maps")
    ranges = read_table(spark, tables_dir, "observation_ranges")

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = spark.read.parquet(log.write(clinical.latest_documents(batch, maps, ranges), "latest"))
        derived = clinical.derive_bmi(clinical.refine(latest), ranges, AS_OF)
        rows = derived.join(latest.select("patient_id", "received_at", "doc_id"), "patient_id")
        log.commit(f"batch {batch_id}", {"derived": log.write(rows.select(*[f.split()[0] for f in BMI_FIELDS.split(", ")]), "derived")})

    _run(table_stream(spark, tables_dir, "patient_documents"), handle, f"{run_dir}/checkpoint", "stream_documents_to_bmi")
    rows = log.read("derived", BMI_FIELDS).groupBy("patient_id").agg(
        F.max_by(F.struct("bmi", "bmi_category", "bmi_calculation_time"), F.struct("received_at", "doc_id")).alias("r"))
    return rows.select("patient_id", "r.*")
