"""Reference-file intake: landing paths, checksums, duplicate detection and the ingest ledger.

Files arrive under ``landing/reference/<dataset>/YYYY/MM/DD/<name>``. A file is
promoted to ``bronze/`` unless the ledger already holds the same key with the
same checksum as done. The ledger keeps only the latest checksum per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkedcare.sources.commits import CommitLog
from linkedcare.streaming.files import copy_to_store

DONE_STATUSES = ("bronze_done", "silver_done")
LANDING_PREFIX = ("landing", "reference")
MIN_PARTS = 7


def decode_key(object_key: Column) -> Column:
    """URL-decoded storage key (``+`` is a space); null when it does not decode."""
    return F.try_url_decode(object_key)


def parse_landing_paths(events: DataFrame) -> DataFrame:
    """Add decoded_key, is_reference, dataset_key, file_name and bronze_key."""
    decoded = decode_key(F.col("object_key"))
    e = events.withColumn("decoded_key", decoded).withColumn("_parts", F.split("decoded_key", "/"))
    parts = F.col("_parts")
    is_ref = F.coalesce((F.size(parts) >= MIN_PARTS) & (F.get(parts, 0) == LANDING_PREFIX[0])
                        & (F.get(parts, 1) == LANDING_PREFIX[1]) & ~F.col("decoded_key").endswith("/"), F.lit(False))
    return e.withColumns({
        "is_reference": is_ref,
        "dataset_key": F.when(is_ref, F.concat(F.lit("reference/"), F.get(parts, 2))),
        "file_name": F.when(is_ref, F.element_at(parts, -1)),
        "bronze_key": F.when(is_ref, F.concat(F.lit("bronze/"),
                                              F.array_join(F.slice(parts, 2, F.size(parts) - 1), "/"))),
    }).drop("_parts")


def file_checksums(events: DataFrame) -> DataFrame:
    """SHA-256 of every arrival, its file name and the ``.sha256`` sidecar line."""
    name = F.element_at(F.split(decode_key(F.col("object_key")), "/"), -1)
    checksum = F.sha2("content", 256)
    return events.select("event_id", checksum.alias("checksum"), name.alias("file_name"),
                         F.concat(checksum, F.lit("  "), name).alias("sidecar_line"))


def done_checksums(ledger: DataFrame) -> DataFrame:
    """(dataset_key, file_name, checksum) the ledger holds as done."""
    return (ledger.where(F.col("status").isin(*DONE_STATUSES))
            .select("dataset_key", "file_name", "checksum").distinct())


def classify_arrivals(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reference arrivals flagged as duplicates of a done ledger entry with the same checksum."""
    ref = parse_landing_paths(events).where("is_reference").withColumn("checksum", F.sha2("content", 256))
    done = done_checksums(ledger).withColumn("_dup", F.lit(True))
    j = ref.join(done, ["dataset_key", "file_name", "checksum"], "left")
    return j.select("event_id", "dataset_key", "file_name", "checksum",
                    F.coalesce("_dup", F.lit(False)).alias("is_duplicate"))


def ingest_records(events: DataFrame) -> DataFrame:
    """Ledger records of non-empty reference arrivals: latest per key (event time, then event id)."""
    ref = parse_landing_paths(events).where(F.col("is_reference") & (F.length("content") > 0))
    rec = ref.select("dataset_key", "file_name", F.struct(
        F.sha2("content", 256).alias("checksum"), F.lit("bronze_done").alias("status"),
        F.col("event_time").alias("ingested_at")).alias("r"), "event_time", "event_id")
    return rec.groupBy("dataset_key", "file_name").agg(
        F.max_by("r", F.struct("event_time", "event_id")).alias("r")).select("dataset_key", "file_name", "r.*")


def upsert_ledger(ledger: DataFrame, records: DataFrame, now=None) -> DataFrame:
    """Merge records into the ledger: insert new keys; update checksum, status and time of existing ones.

    ``rows_bronze`` and ``created_at`` are kept for existing keys; ``updated_at``
    is set on changed rows when ``now`` is given.
    """
    base = ledger.dropDuplicates(["dataset_key", "file_name"])
    r = records.select("dataset_key", "file_name", F.col("checksum").alias("_c"), F.col("status").alias("_s"),
                       F.col("ingested_at").alias("_t"), F.lit(True).alias("_new"))
    j = base.join(r, ["dataset_key", "file_name"], "full_outer")
    hit = F.coalesce(F.col("_new"), F.lit(False))
    out = j.select(
        "dataset_key", "file_name",
        F.when(hit, F.col("_c")).otherwise(F.col("checksum")).alias("checksum"),
        F.when(hit, F.col("_s")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_t")).otherwise(F.col("ingested_at")).alias("ingested_at"),
        F.col("rows_bronze").cast("int").alias("rows_bronze"),
        F.coalesce(F.col("created_at"), F.col("_t")).alias("created_at"),
        (F.when(hit, F.lit(now).cast("timestamp")).otherwise(F.col("updated_at")) if now is not None
         else F.coalesce(F.col("updated_at"), F.col("_t"))).alias("updated_at"))
    return out


def ingest_outcomes(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Outcome of each arrival in (event_time, event_id) order: skipped, rejected, duplicate or promoted.

    After any accepted arrival the ledger holds its checksum as done, whether it
    was promoted or a duplicate. So the state an arrival meets is the previous
    accepted arrival of its key, or the initial ledger for the first one: a
    ``lag`` per key replaces an event-by-event loop.
    """
    e = parse_landing_paths(events).withColumn(
        "checksum", F.when(F.col("is_reference"), F.sha2("content", 256)))
    accepted = F.col("is_reference") & (F.length("content") > 0)
    acc = e.where(accepted)
    w = Window.partitionBy("dataset_key", "file_name").orderBy("event_time", "event_id")
    acc = acc.withColumn("_prev", F.lag("checksum").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    done = done_checksums(ledger).withColumn("_in_ledger", F.lit(True))
    acc = acc.join(done, ["dataset_key", "file_name", "checksum"], "left")
    dup = F.when(F.col("_first"), F.coalesce(F.col("_in_ledger"), F.lit(False))).otherwise(
        F.col("_prev") == F.col("checksum"))
    acc = acc.select("event_id", F.when(dup, "duplicate").otherwise("promoted").alias("_outcome"))
    out = e.join(acc, "event_id", "left")
    outcome = (F.when(~F.col("is_reference"), "skipped").when(F.length("content") == 0, "rejected")
               .otherwise(F.col("_outcome")))
    return out.select("event_id", outcome.alias("outcome"), "dataset_key", "file_name", "bronze_key", "checksum",
                      "event_time", "content")


def ledger_after(ledger: DataFrame, outcomes: DataFrame, now=None) -> DataFrame:
    """The ledger after promotions: each promoted key takes its last promotion's checksum and time."""
    promoted = outcomes.where(F.col("outcome") == "promoted").select(
        "dataset_key", "file_name", F.struct("checksum", F.lit("bronze_done").alias("status"),
                                             F.col("event_time").alias("ingested_at")).alias("r"), "event_time", "event_id")
    last = promoted.groupBy("dataset_key", "file_name").agg(
        F.max_by("r", F.struct("event_time", "event_id")).alias("r")).select("dataset_key", "file_name", "r.*")
    return upsert_ledger(ledger, last, now)


LEDGER_FIELDS = ("dataset_key string, file_name string, checksum string, status string, ingested_at timestamp, "
                 "rows_bronze int, created_at timestamp, updated_at timestamp")
OUTCOME_FIELDS = ("event_id bigint, outcome string, dataset_key string, file_name string, bronze_key string, checksum string, "
                  "event_time timestamp, copied boolean")


def current_ledger(log: CommitLog, initial: DataFrame) -> DataFrame:
    """The ledger as the last finished run left it, or the initial one."""
    done = log.commits()
    return log.spark.read.schema(LEDGER_FIELDS).parquet(done[-1].outputs["ledger"]) if done else initial


def promote_files(events: DataFrame, initial_ledger: DataFrame, root: str, now=None) -> DataFrame:
    """Promote arrived files to ``<root>/store/bronze/...`` and keep the ledger; returns the outcome of each event.

    A run takes the events that no earlier run under ``root`` finished. It first writes down what is to be
    copied, then copies, then writes the ledger, and commits all of it at the end. A run that fails before
    that leaves the ledger as it was, and the next one does the same copies again. Without new events
    nothing changes. Where several promoted files share a key, the last one's content stays there.
    """
    spark, log = events.sparkSession, CommitLog(events.sparkSession, f"{root}/runs")
    new = events.join(log.read("outcomes", OUTCOME_FIELDS).select("event_id"), "event_id", "left_anti")
    if not new.isEmpty():
        ledger = current_ledger(log, initial_ledger)
        outcomes = ingest_outcomes(new, ledger).drop("content")
        last = outcomes.where("outcome = 'promoted'").groupBy("bronze_key").agg(
            F.max_by("event_id", F.struct("event_time", "event_id")).alias("event_id")).select("event_id", F.lit(True).alias("copied"))
        plan = outcomes.join(last, "event_id", "left").withColumn("copied", F.coalesce("copied", F.lit(False)))
        written = log.write(plan.select(*[f.split()[0] for f in OUTCOME_FIELDS.split(", ")]), "outcomes")
        plan = spark.read.schema(OUTCOME_FIELDS).parquet(written)
        contents = plan.where("copied").select("event_id", "bronze_key").join(new.select("event_id", "content"), "event_id")
        copies = log.write(copy_to_store(contents, "bronze_key", "content", f"{root}/store"), "copies")
        after = ledger_after(ledger, plan, now).select(*[f.split()[0] for f in LEDGER_FIELDS.split(", ")])
        log.commit(f"run {len(log.commits()) + 1}", {"outcomes": written, "copies": copies, "ledger": log.write(after, "ledger")})
    return log.read("outcomes", OUTCOME_FIELDS)


def landing_key(source: Column, ingested_at: Column, file_name: Column) -> Column:
    """``landing/reference/{source}/YYYY/MM/DD/{name}``, dated by ingestion time; null for blank parts."""
    blank = (F.coalesce(F.length(F.trim(source)), F.lit(0)) == 0) | (F.coalesce(F.length(F.trim(file_name)), F.lit(0)) == 0)
    key = F.concat_ws("/", F.lit("landing/reference"), source, F.date_format(ingested_at, "yyyy/MM/dd"), file_name)
    return F.when(~blank & ingested_at.isNotNull(), key)


def land_files(files: DataFrame, root: str) -> DataFrame:
    """Store downloaded files (``source, file_name, ingested_at, content``) under ``root`` by their landing keys.

    Blank parts, parts that lead to another folder and empty files are rejected with a reason instead of a
    key. Of several files with one key the last ingested is stored. ``root`` must be new; ``root/files``
    takes the files and ``root/written`` the list of them, from which the keys come.
    """
    key = landing_key(F.col("source"), F.col("ingested_at"), F.col("file_name"))
    leads_away = F.col("source").rlike(r"/|^\.\.?$") | F.col("file_name").rlike(r"/|^\.\.?$")
    reason = (F.when(key.isNull(), "blank path part").when(leads_away, "path part leads to another folder")
              .when(F.coalesce(F.length("content"), F.lit(0)) == 0, "empty file"))
    files = files.withColumn("reason", reason).withColumn("_key", F.when(F.col("reason").isNull(), key))
    last = files.where("_key is not null").groupBy("_key").agg(F.max_by("content", F.struct("ingested_at", "content")).alias("content"))
    copy_to_store(last, "_key", "content", f"{root}/files").write.parquet(f"{root}/written")
    written = files.sparkSession.read.schema("key string, bytes long").parquet(f"{root}/written").select(F.col("key").alias("landing_key"))
    return (files.join(written, F.col("_key") == F.col("landing_key"), "left").drop("_key")
            .withColumn("accepted", F.col("landing_key").isNotNull()))
