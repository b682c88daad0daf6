"""Runs that take feed files through the layers and commit what they wrote.

Each run writes into folders of its own under a :class:`CommitLog` and names them in one record at its end. So
the tables grow by appending, a failed run leaves no trace in them, and a run repeated under its name replaces
its own rows only. The library removes no source file: :func:`releasable` tells which ones may go.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.functions.identifiers import clean_identifier
from linkedcare.operators import canonical, clinical, cohort
from linkedcare.operators.pseudonyms import Pseudonymiser
from linkedcare.operators.quality import first_error
from linkedcare.sources.commits import CommitLog
from linkedcare.sources.feeds import GP_FEED, FeedSpec, read_feed_files

#: The cells that identify a person, with the labels that bind their pseudonyms to a field.
IDENTIFYING = {"nhs_number": "nhs_number", "given_name": "given_name", "family_name": "family_name",
               "date_of_birth": "date_of_birth", "postcode": "postcode", "sex": "gender"}
CANONICAL_FIELDS = ("feed_file string, nhs_number string, given_name string, family_name string, date_of_birth string, postcode string, "
                    "sex string, height_cm decimal(5,2), weight_kg decimal(5,2), height_observation_time timestamp, "
                    "weight_observation_time timestamp, source_row_id bigint")
COUNT_FIELDS = "feed_file string, lines bigint, in_cohort bigint, valid bigint, measured bigint, patients bigint"


def conform_files(spark: SparkSession, files: list[str], members: DataFrame, spec: FeedSpec, log: CommitLog, run: str,
                  release: bool = False) -> None:
    """Keep the lines of cohort members from feed ``files``; with ``release``, say that the files may go afterwards."""
    kept = cohort.filter_to_cohort(read_feed_files(spark, files, spec, glob="*"), members)
    log.commit(run, {"conformed": log.write(kept, "conformed")}, inputs=files, notes={"release": str(release)})


def releasable(log: CommitLog) -> list[str]:
    """Source files that finished runs have fully taken over and were asked to release."""
    return [f for c in log.commits() if c.notes.get("release") == str(True) for f in c.inputs]


def canonical_from_gp_lines(lines: DataFrame, members: DataFrame, keys: Pseudonymiser, log: CommitLog, run: str) -> DataFrame:
    """Take GP feed lines through cohort filter, validation and pseudonymisation to canonical patients; returns their whole table.

    Writes ``lines`` (pseudonymised, one folder per feed file), ``canonical``, ``rejects`` (row_id and reason) and
    ``counts`` (lines that reach each layer, per file). The six identifying cells are stored nowhere but as pseudonyms.
    The lines of a large feed file are written by several tasks, into several files of its folder.
    """
    measured = F.lit(True)
    for rule in canonical.MEASUREMENTS:
        measured = measured & canonical.measurement_ok(*rule)
    cells = [c for value, unit, date, _ in canonical.MEASUREMENTS for c in (value, unit, date)]
    nulled = {c: canonical.nullify_tokens(F.col(c)) for c in cells}
    kept = cohort.filter_to_cohort(lines, members).withColumn("reason", first_error(GP_FEED)).withColumns(nulled)
    kept = kept.withColumn("reason", F.coalesce("reason", F.when(~measured, "Invalid measurement"))).persist()
    valid = kept.where("reason is null or reason = 'Invalid measurement'").withColumn("measured", F.col("reason").isNull()).drop("reason")
    hidden = keys.pseudonymise(valid, IDENTIFYING, sources={"nhs_number": clean_identifier(F.col("nhs_number"))})
    outputs = {"rejects": log.write(kept.where("reason is not null").select("row_id", "feed_file", "reason"), "rejects"),
               "lines": log.write(hidden.drop("address_line").hint("rebalance", "feed_file"), "lines", by="feed_file")}
    stored = lines.sparkSession.read.schema(hidden.drop("address_line").schema).parquet(outputs["lines"])
    row = F.struct(*canonical.canonical_projection(GP_FEED), F.col("row_id").alias("source_row_id"))
    first = stored.where("measured").groupBy("feed_file", F.col("nhs_number").alias("_key")).agg(F.min_by(row, F.struct("line_no", "row_id")).alias("r"))
    outputs["canonical"] = log.write(first.select("feed_file", "r.*"), "canonical")
    layers = (lines.groupBy("feed_file").agg(F.count("*").alias("lines"))
              .join(kept.groupBy("feed_file").agg(F.count("*").alias("in_cohort")), "feed_file", "left")
              .join(stored.groupBy("feed_file").agg(F.count("*").alias("valid"), F.count_if("measured").alias("measured")), "feed_file", "left")
              .join(log.spark.read.parquet(outputs["canonical"]).groupBy("feed_file").agg(F.count("*").alias("patients")), "feed_file", "left"))
    outputs["counts"] = log.write(layers.na.fill(0), "counts")
    kept.unpersist()
    log.commit(run, outputs)
    return log.read("canonical", CANONICAL_FIELDS)


def derive_changed(refined: DataFrame, ranges: DataFrame, log: CommitLog, as_of: dt.date) -> DataFrame:
    """BMI of the refined patients updated since the last run, added to the derived table; returns that table.

    ``refined`` has ``updated_at`` and, as its partition column, the date ``updated_on``. Rows count if updated
    strictly after the latest time that earlier runs saw; only partitions from that day on are read. Of several
    rows of one patient the latest updated counts. Without changes nothing is written.
    """
    marks = [dt.datetime.fromisoformat(c.notes["seen_until"]) for c in log.commits()]
    changed = refined
    if marks:
        changed = refined.where((F.col("updated_on") >= F.lit(max(marks).date())) & (F.col("updated_at") > F.lit(max(marks))))
    latest = changed.agg(F.max("updated_at")).first()[0]
    if latest is not None:
        derived = clinical.derive_bmi(changed.drop("updated_on"), ranges, as_of).join(
            changed.groupBy("patient_id").agg(F.max("updated_at").alias("updated_at")), "patient_id")
        log.commit(f"until {latest.isoformat()}", {"derived": log.write(derived, "derived")}, notes={"seen_until": latest.isoformat()})
    fields = "patient_id bigint, bmi decimal(5,2), bmi_category string, bmi_category_system string, bmi_calculation_time timestamp, updated_at timestamp"
    rows = log.read("derived", fields)
    kept = rows.groupBy("patient_id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "patient_id"]), "updated_at").alias("r"))
    return kept.select("patient_id", "r.*")
