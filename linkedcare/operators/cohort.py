"""Cohort building from uploaded identifier lists, and cohort filtering of feeds.

A cohort run is one upload folder: several GP lists and one hospital list,
each with a SHA-256 sidecar. Every sidecar is verified before a run yields
anything; a mismatch, a missing sidecar or an empty file stops the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.functions.cells import is_absent_identifier, remove_whitespace, strip
from linkedcare.functions.identifiers import clean_identifier
from linkedcare.operators.pseudonyms import Pseudonymiser
from linkedcare.operators.topn import first_n_per_group

LIST_PREAMBLE_LINES = 13  # report lines before the header in an uploaded list
DEFAULT_COHORT_CAP = 5000


def read_identifier_lists(files: DataFrame, preamble_lines: int = LIST_PREAMBLE_LINES) -> DataFrame:
    """Entries of every list file: the text before the first comma of each non-empty data line.

    ``line_no`` counts from 1 at the file's first line. The preamble and the
    header line are skipped; repeats are kept.
    """
    lines = files.select("file_id", "file_name",
                         F.posexplode(F.split(F.decode("content", "UTF-8"), "\n")).alias("pos", "line"))
    return (lines.where((F.col("pos") >= preamble_lines + 1) & (F.length("line") > 0))
            .select("file_id", "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                    F.substring_index("line", ",", 1).alias("entry")))


def verify_checksums(files: DataFrame) -> DataFrame:
    """Per file: expected (sidecar's first token, lower case) and actual SHA-256, ``ok`` and ``run_ok``."""
    checked = files.select(
        "file_id", "batch_folder",
        F.when(F.col("sidecar").isNotNull(),
               F.lower(F.regexp_extract("sidecar", r"^\s*(\S*)", 1))).alias("expected"),
        F.sha2("content", 256).alias("actual"),
        (F.length("content") > 0).alias("_non_empty"))
    checked = checked.withColumn("ok", F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)))
    runs = checked.groupBy("batch_folder").agg(F.bool_and(F.col("ok") & F.col("_non_empty")).alias("run_ok"))
    return checked.join(runs, "batch_folder").select("file_id", "batch_folder", "expected", "actual", "ok", "run_ok")


def valid_entries(files: DataFrame) -> DataFrame:
    """List entries with their file's run and kind, and the cleaned identifier (null when invalid)."""
    meta = files.select("file_id", "batch_folder", "source_kind")
    entries = read_identifier_lists(files).join(meta, "file_id")
    return entries.withColumn("identifier", clean_identifier(F.col("entry")))


def _first_lines(entries: DataFrame) -> DataFrame:
    """Distinct valid identifiers per file with the line of their first occurrence."""
    return (entries.where(F.col("identifier").isNotNull())
            .groupBy("file_id", "batch_folder", "source_kind", "identifier")
            .agg(F.min("line_no").alias("first_line")))


def _gp_files_per_run(files: DataFrame) -> DataFrame:
    return files.groupBy("batch_folder").agg(F.count_if(F.col("source_kind") == "gp").alias("gp_files"))


def intersection_identifiers(files: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Per verified run: distinct valid hospital-list identifiers also on one of its GP lists."""
    checks = checks if checks is not None else verify_checksums(files)
    ok_runs = checks.where("run_ok").select("batch_folder").distinct()
    firsts = _first_lines(valid_entries(files)).join(ok_runs, "batch_folder", "left_semi")
    sft = firsts.where(F.col("source_kind") == "sft").select("batch_folder", "identifier").distinct()
    gp = firsts.where(F.col("source_kind") == "gp").select("batch_folder", "identifier").distinct()
    return sft.join(gp, ["batch_folder", "identifier"], "left_semi")


def quota_identifiers(files: DataFrame, cap: int = DEFAULT_COHORT_CAP, checks: DataFrame | None = None) -> DataFrame:
    """Per verified run: the distinct union of each GP list's first ``cap // gp lists`` distinct valid identifiers."""
    checks = checks if checks is not None else verify_checksums(files)
    ok_runs = checks.where("run_ok").select("batch_folder").distinct()
    firsts = (_first_lines(valid_entries(files)).where(F.col("source_kind") == "gp")
              .join(ok_runs, "batch_folder", "left_semi")
              .join(_gp_files_per_run(files), "batch_folder"))
    quota = F.floor(F.lit(cap) / F.col("gp_files"))
    picked = first_n_per_group(firsts, ["file_id"], ["first_line", "identifier"], quota, cap, "identifier")
    return picked.select("batch_folder", "identifier").distinct()


def cohort_summary(files: DataFrame, cap: int = DEFAULT_COHORT_CAP) -> DataFrame:
    """Per list file: entries, distinct valid identifiers, overlap with the run's hospital list,
    the number a quota run samples, and whether the run verified."""
    entries = valid_entries(files)
    raw = entries.groupBy("file_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    firsts = _first_lines(entries)
    distinct = firsts.groupBy("file_id").agg(F.count(F.lit(1)).alias("valid_distinct"))
    sft_ids = firsts.where(F.col("source_kind") == "sft").select("batch_folder", "identifier").distinct()
    overlap = (firsts.where(F.col("source_kind") == "gp")
               .join(sft_ids, ["batch_folder", "identifier"], "left_semi")
               .groupBy("file_id").agg(F.count(F.lit(1)).alias("overlap_n")))
    checks = verify_checksums(files).select("file_id", "run_ok")
    base = files.select("file_id", "batch_folder", "source_kind").join(_gp_files_per_run(files), "batch_folder")
    out = (base.join(raw, "file_id", "left").join(distinct, "file_id", "left").join(overlap, "file_id", "left")
           .join(checks, "file_id", "left"))
    is_gp = F.col("source_kind") == "gp"
    valid_distinct = F.coalesce(F.col("valid_distinct"), F.lit(0)).cast("bigint")
    return out.select(
        "file_id", "batch_folder",
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        valid_distinct.alias("valid_distinct"),
        F.when(is_gp, F.coalesce(F.col("overlap_n"), F.lit(0))).cast("bigint").alias("overlapping"),
        F.when(is_gp, F.least(valid_distinct, F.floor(F.lit(cap) / F.col("gp_files")))).cast("bigint").alias("sampled"),
        "run_ok")


def cohort_identifiers(files: DataFrame) -> DataFrame:
    """Plaintext cohort: the distinct union over all runs of identifiers the intersection accepts."""
    return intersection_identifiers(files).select("identifier").distinct()


def flag_cohort_members(lines: DataFrame, cohort: DataFrame, column: str = "nhs_number") -> DataFrame:
    """``is_member``: the stripped identifier cell equals a cohort identifier exactly; never null."""
    keyed = lines.select("row_id", strip(F.col(column)).alias("_key"))
    members = cohort.select(F.col("identifier").alias("_key"), F.lit(True).alias("_hit"))
    return keyed.join(members, "_key", "left").select(
        "row_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("is_member"))


def filter_to_cohort(lines: DataFrame, cohort: DataFrame, column: str = "nhs_number") -> DataFrame:
    """Lines whose whitespace-free identifier is in the cohort, unchanged, repeats included.

    Lines with an absent identifier (null, empty, any-case nan/none/null) are
    dropped first. An empty cohort keeps nothing.
    """
    present = lines.where(~is_absent_identifier(F.col(column)))
    keyed = present.withColumn("_key", remove_whitespace(F.col(column)))
    members = cohort.select(F.col("identifier").alias("_key"))
    return keyed.join(members, "_key", "left_semi").drop("_key")


def stage_counts(lines: DataFrame, kept: DataFrame, column: str = "nhs_number") -> DataFrame:
    """Per file: lines processed, lines kept and distinct members among kept lines."""
    processed = lines.groupBy("feed_file").agg(F.count(F.lit(1)).alias("processed"))
    retained = kept.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("retained"),
        F.count_distinct(remove_whitespace(F.col(column))).alias("members"))
    out = processed.join(retained, "feed_file", "left")
    return out.select("feed_file", "processed",
                      F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
                      F.coalesce("members", F.lit(0)).cast("bigint").alias("members"))


def read_cohort_store(spark: SparkSession, path: str) -> DataFrame:
    """Distinct (batch_folder, member) of the cohorts saved under ``path``, one folder ``batch_folder=...`` each.

    Files have no header and the member in the first column. Blank and any-case nan entries are dropped; a
    cohort left with none raises an error, as filtering by it would silently drop every line.
    """
    saved = spark.read.schema("member string, batch_folder string").csv(path).withColumn("member", strip(F.col("member")))
    usable = F.coalesce((F.col("member") != "") & (F.lower("member") != "nan"), F.lit(False))
    empty = saved.groupBy("batch_folder").agg(F.count_if(usable).alias("n")).where("n = 0").first()
    if empty is not None:
        raise ValueError(f"saved cohort {empty.batch_folder!r} has no usable entry")
    return saved.where(usable).distinct()


def filter_to_saved_cohorts(lines: DataFrame, members: DataFrame, keys: Pseudonymiser, version: str,
                            column: str = "nhs_number") -> DataFrame:
    """Each line once for every saved cohort that holds the pseudonym of its identifier; cells unchanged.

    Each distinct identifier is encrypted once, however many lines carry it.
    """
    cell = remove_whitespace(F.col(column))
    keyed = lines.withColumn("_key", F.when(~is_absent_identifier(cell), cell))
    ids = keyed.where("_key is not null").select("_key").distinct()
    ids = keys.pseudonymise(ids, {"member": column}, version=version, sources={"member": F.col("_key")})
    # The aggregate keeps the join's filters from being pushed into, and multiplying, the encryption expressions.
    ids = ids.groupBy("_key").agg(F.first("member").alias("member"))
    return keyed.join(ids.join(members, "member").select("_key", "batch_folder"), "_key").drop("_key")
