"""End-to-end runs that also write their outputs.

Each takes an input tables folder and an output folder. Tables are written as
Parquet snapshots into a new folder per run; a run fails if its outputs exist, and
replaces nothing. Tables that grow from run to run are kept by commit records (see ``feed_runs``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.operators import canonical, clinical, cohort, identity, intake, pseudonyms, quality
from linkedcare.plans import jobs
from linkedcare.plans.feed_runs import derive_changed
from linkedcare.sources.commits import CommitLog
from linkedcare.sources.feeds import FeedSpec, GP_FEED, SFT_FEED, write_feed_files
from linkedcare.sources.tables import read_table


def conform_feed(spark: SparkSession, tables_dir: str, out_dir: str, spec: FeedSpec = GP_FEED) -> DataFrame:
    """Cohort-filter a feed and write kept lines per input file with the original header.

    A file whose lines were all dropped still gets its header. Inputs are not
    deleted. Returns per-file counts of lines processed, kept and members.
    """
    lines = read_table(spark, tables_dir, f"{spec.name}_feed")
    ids = cohort.cohort_identifiers(read_table(spark, tables_dir, "list_files"))
    kept = cohort.filter_to_cohort(lines, ids).cache()
    write_feed_files(kept, lines.select("feed_file"), spec, f"{out_dir}/conformed")
    counts = cohort.stage_counts(lines, kept)
    counts.write.parquet(f"{out_dir}/stage_counts")
    kept.unpersist()
    return counts


def build_cohorts(spark: SparkSession, tables_dir: str, out_dir: str, keys: pseudonyms.Pseudonymiser,
                  mode: str = "intersection") -> DataFrame:
    """Verify every sidecar, then write each verified run's cohort: sorted, distinct, headerless, one column.

    ``mode`` is ``intersection`` (hospital list within the GP lists) or ``quota``.
    Per-file counts go to ``<out>/cohort_summary``.
    """
    files = read_table(spark, tables_dir, "list_files")
    checks = cohort.verify_checksums(files).cache()
    checks.write.parquet(f"{out_dir}/checksums")
    ids = (cohort.intersection_identifiers(files, checks) if mode == "intersection"
           else cohort.quota_identifiers(files, checks=checks))
    members = jobs.pseudonymise_members(keys, ids)
    (members.repartition("batch_folder").sortWithinPartitions("batch_folder", "member")
     .write.partitionBy("batch_folder").option("header", False).csv(f"{out_dir}/cohorts"))
    summary = cohort.cohort_summary(files)
    summary.write.parquet(f"{out_dir}/cohort_summary")
    checks.unpersist()
    return members


def pseudonymise_feed(spark: SparkSession, tables_dir: str, out_dir: str, run_ts: dt.datetime,
                      keys: pseudonyms.Pseudonymiser, spec: FeedSpec = SFT_FEED) -> DataFrame:
    """Validate and pseudonymise a feed; write valid lines per input file, rejects and counts.

    Valid lines go to ``<out>/pseudonymised/<feed>/YYYY/MM/DD/raw/``, as ``patient_<time>_<name>`` per
    input file; a file with no valid line writes nothing. Rejected lines and their
    reasons are kept in ``<out>/rejects``.
    """
    lines = read_table(spark, tables_dir, f"{spec.name}_feed")
    out, rejects = pseudonyms.pseudonymise_feed(keys, lines, spec)
    rejects.write.parquet(f"{out_dir}/rejects")
    quality.validation_summary(lines, spec).write.parquet(f"{out_dir}/validation_summary")
    quality.error_breakdown(rejects).write.parquet(f"{out_dir}/error_breakdown")
    stamp = run_ts.strftime("%Y%m%d%H%M%S")
    renamed = out.withColumn("feed_file", F.regexp_replace("feed_file", "([^/]+)$", f"patient_{stamp}_$1"))
    write_feed_files(renamed, renamed.select("feed_file"), spec,
                     f"{out_dir}/pseudonymised/{spec.name}_feed/{run_ts:%Y/%m/%d}/raw")
    return out


def canonicalise_feed(spark: SparkSession, tables_dir: str, out_dir: str, run_ts: dt.datetime,
                      spec: FeedSpec = GP_FEED) -> DataFrame:
    """Add this run's canonical rows (with created_at and updated_at) and conflicts to the tables under ``out_dir``.

    Earlier runs' files stay as they are. A run repeated with the same time replaces its own rows.
    """
    lines, log = read_table(spark, tables_dir, f"{spec.name}_feed"), CommitLog(spark, f"{out_dir}/{spec.name}")
    rows = canonical.canonicalise(lines, spec).withColumns(
        {"created_at": F.lit(run_ts).cast("timestamp"), "updated_at": F.lit(run_ts).cast("timestamp")})
    log.commit(run_ts.isoformat(), {"canonical": log.write(rows, "canonical"), "conflicts": log.write(canonical.find_conflicts(lines, spec), "conflicts")})
    return log.read("canonical", rows.schema)


def match_patients(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Resolve requests, write results, the summary, and the index with new unverified patients appended.

    New ids are materialised once (written with the results) so that results
    and index agree even if a task is retried.
    """
    requests = read_table(spark, tables_dir, "match_requests")
    index = read_table(spark, tables_dir, "patient_index")
    results, new_rows = identity.match_patients(requests, index, jobs.AS_OF)
    results.write.parquet(f"{out_dir}/results")
    written = spark.read.parquet(f"{out_dir}/results")
    identity.match_summary(written).write.parquet(f"{out_dir}/summary")
    added = written.where(F.col("outcome") == "new").select(
        F.col("patient_ids")[0].alias("patient_id"),
        *[F.col(r).alias(i) for r, i in identity.FIELD_MAP.items()], F.lit(False).alias("verified"))
    index.unionByName(added, allowMissingColumns=True).write.parquet(f"{out_dir}/patient_index")
    return written


def prepare_trace_batch(spark: SparkSession, tables_dir: str, out_dir: str, run_ts: dt.datetime) -> DataFrame:
    """Write the 23-column trace request and the trace-status table with the requested ids marked submitted."""
    index = read_table(spark, tables_dir, "patient_index")
    status = read_table(spark, tables_dir, "trace_status")
    request, submitted = identity.prepare_trace_batch(index, status, run_ts)
    request.coalesce(1).write.option("header", True).csv(f"{out_dir}/trace_request")
    identity.mark_submitted(status, submitted).write.parquet(f"{out_dir}/trace_status")
    return request


def documents_to_bmi(spark: SparkSession, tables_dir: str, out_dir: str, run_ts: dt.datetime) -> DataFrame:
    """Validate documents, keep raw and calculated copies, and write the refined and derived tables."""
    docs = read_table(spark, tables_dir, "patient_documents")
    parsed = clinical.parse_documents(docs)
    valid = parsed.where("valid").select("doc_id", "received_at", "body")
    for copy in ("raw", "calculated"):
        valid.select(F.col("body").alias("value")).write.text(
            f"{out_dir}/pseudonymised/{run_ts:%Y/%m/%d}/{copy}")
    refined = clinical.refine_patients(docs, read_table(spark, tables_dir, "concept_maps"),
                                       read_table(spark, tables_dir, "observation_ranges"))
    refined = refined.withColumns({"created_at": F.lit(run_ts).cast("timestamp"),
                                   "updated_at": F.lit(run_ts).cast("timestamp")})
    refined.withColumn("updated_on", F.to_date("updated_at")).write.partitionBy("updated_on").parquet(f"{out_dir}/refined")
    return derive_changed(spark.read.parquet(f"{out_dir}/refined"), read_table(spark, tables_dir, "observation_ranges"),
                          CommitLog(spark, f"{out_dir}/derived"), jobs.AS_OF)


def upsert_ledger(spark: SparkSession, tables_dir: str, out_dir: str, run_ts: dt.datetime) -> DataFrame:
    """Merge arrival records into the ledger and write it as a new snapshot (updated_at set on changed rows)."""
    records = intake.ingest_records(read_table(spark, tables_dir, "landing_events"))
    ledger = intake.upsert_ledger(read_table(spark, tables_dir, "ingest_ledger"), records, now=run_ts)
    ledger.write.parquet(f"{out_dir}/ingest_ledger")
    return spark.read.parquet(f"{out_dir}/ingest_ledger")
