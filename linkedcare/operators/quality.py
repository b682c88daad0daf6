"""Feed validation, reject tables and per-file quality counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkedcare.functions.cells import is_missing, is_present, strip
from linkedcare.functions.dates import age_years, parse_dd_mon_yy, parse_iso_ymd
from linkedcare.functions.demographics import is_valid_postcode
from linkedcare.functions.identifiers import clean_identifier, is_valid_identifier
from linkedcare.sources.feeds import FeedSpec


def parse_feed_date(c: Column, spec: FeedSpec, as_of=None) -> Column:
    """Date cell of a feed in the feed's own style (stripped first); null when it does not parse."""
    s = strip(c)
    if spec.date_style == "dd-Mon-yy":
        return parse_dd_mon_yy(s, as_of)
    return parse_iso_ymd(s)


def rule_passes(spec: FeedSpec, column: str, kind: str) -> Column:
    """One validation rule as a never-null boolean; a missing cell fails every rule."""
    c = F.col(column)
    present = ~is_missing(c)
    if kind == "identifier":
        ok = is_valid_identifier(c)
    elif kind == "present":
        ok = is_present(c)
    elif kind == "date":
        ok = parse_feed_date(c, spec).isNotNull()
    elif kind == "sex":
        ok = F.coalesce(strip(c).isin(*spec.allowed_sex), F.lit(False))
    elif kind == "postcode":
        ok = is_valid_postcode(c)
    else:
        raise ValueError(f"unknown rule kind {kind!r}")
    return present & ok


def first_error(spec: FeedSpec) -> Column:
    """``Invalid <header>`` for the first failing rule in order, or null when the line passes."""
    return F.coalesce(*[F.when(~rule_passes(spec, col, kind), F.lit(f"Invalid {label}"))
                        for col, label, kind in spec.rules])


def validate_records(lines: DataFrame, spec: FeedSpec) -> tuple[DataFrame, DataFrame]:
    """Split feed lines into (valid lines, rejects of ``row_id, error``)."""
    missing = [c for c, _, _ in spec.rules if c not in lines.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    checked = lines.withColumn("_error", first_error(spec))
    valid = checked.where(F.col("_error").isNull()).drop("_error")
    rejects = checked.where(F.col("_error").isNotNull()).select("row_id", F.col("_error").alias("error"))
    return valid, rejects


def error_breakdown(rejects: DataFrame) -> DataFrame:
    """Rejected lines per error message."""
    return rejects.groupBy("error").agg(F.count(F.lit(1)).alias("rows"))


def validation_summary(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Input, valid, invalid and pseudonymised counts per file, plus a total row (feed_file null)."""
    flagged = lines.select("feed_file", first_error(spec).isNull().alias("ok"))
    per = flagged.rollup("feed_file").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if("ok").alias("valid_rows"),
        F.count_distinct("feed_file").alias("files_processed"))
    return per.select(
        "feed_file", "input_rows", "valid_rows",
        (F.col("input_rows") - F.col("valid_rows")).alias("invalid_rows"),
        F.col("valid_rows").alias("pseudonymised_rows"),
        F.col("files_processed").cast("bigint").alias("files_processed"))


def repeated_lines(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per file: lines, and lines that repeat an earlier line of the same file exactly (null-safe).

    Equal lines are grouped first (map-side partial aggregation keeps a hot
    repeated line cheap); every group contributes its size minus one repeats.
    A line stands in its group as the SHA-256 of its cells, each with its length
    or marked as null, so a group takes the same little memory however long its line is.
    """
    cells = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in spec.cells]
    line = F.unhex(F.sha2(F.concat(*cells), 256))
    groups = lines.groupBy("feed_file", line.alias("line")).agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("feed_file").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeats"))


def late_files(lines: DataFrame, as_of, max_lag_days: int = 30) -> DataFrame:
    """Files that arrived more than ``max_lag_days`` after their latest consultation date."""
    dated = lines.select("feed_file", "received_at",
                         parse_dd_mon_yy(F.col("consultation_date"), as_of).alias("consulted"))
    per = dated.groupBy("feed_file").agg(F.max("consulted").alias("latest_consultation"),
                                         F.max("received_at").alias("received_at"))
    lag = F.datediff(F.to_date("received_at"), F.col("latest_consultation"))
    return per.where(lag > max_lag_days).select("feed_file", "latest_consultation", lag.cast("int").alias("lag_days"))


def practice_of(feed_file: Column) -> Column:
    """Practice code from a GP extract file name (``gpx_extract_<practice>_<n>.csv``)."""
    name = F.element_at(F.split(feed_file, "/"), -1)
    return F.regexp_extract(name, r"gpx_extract_([^_]*)_", 1)


def approx_distinct_identifiers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines (exact) and approximate distinct valid identifiers (HyperLogLog++) per practice."""
    return (lines.select(practice_of(F.col("feed_file")).alias("practice"),
                         clean_identifier(F.col("nhs_number")).alias("id"))
            .groupBy("practice")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("id", rsd).cast("bigint").alias("distinct_ids")))


def derive_before_masking(lines: DataFrame, as_of) -> DataFrame:
    """Age and adulthood of each GP line at ``as_of``, from the plaintext birth date.

    Run this before the birth date is pseudonymised; afterwards it cannot be computed.
    """
    dob = parse_dd_mon_yy(F.when(~is_missing(F.col("date_of_birth")), F.col("date_of_birth")), as_of)
    age = age_years(dob, as_of)
    return lines.select("row_id", age.alias("age_years"), (age >= 18).alias("is_adult"))
