"""Canonical patient rows: validate, project by position, first valid line wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkedcare.functions.cells import is_present, nullify_tokens
from linkedcare.functions.dates import parse_dd_mon_yy
from linkedcare.functions.demographics import clean_birth_date, clean_name, clean_postcode
from linkedcare.functions.identifiers import clean_identifier, normalise_identifier
from linkedcare.sources.feeds import FeedSpec, with_null_tokens

PLACEHOLDER_IDENTIFIER = "9999999999"  # identifier some GP systems write for unknown patients
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
MEASUREMENTS = (("height_cm", "height_unit", "height_observation_time", "cm"),
                ("weight_kg", "weight_unit", "weight_observation_time", "kg"))


def measurement_ok(value: str, unit: str, date: str, expected_unit: str) -> Column:
    """A missing value (null once null tokens are removed) passes. Otherwise: a plain decimal below 1000, the exact unit and a parsable date."""
    v = F.col(value)
    empty = v.isNull()
    number = F.coalesce(v.rlike(PLAIN_DECIMAL), F.lit(False))
    below = v.try_cast("decimal(38,10)") < 1000
    ok = number & F.coalesce(below, F.lit(False)) & F.coalesce(F.col(unit) == expected_unit, F.lit(False)) \
        & parse_dd_mon_yy(F.col(date)).isNotNull()
    return empty | ok


def canonical_valid(spec: FeedSpec) -> Column:
    """The six demographic fields are present, and (GP) each measurement is absent or valid."""
    ok = F.lit(True)
    for cell in spec.canonical.values():
        ok = ok & is_present(F.col(cell))
    if spec.has_measurements:
        for value, unit, date, expected in MEASUREMENTS:
            ok = ok & measurement_ok(value, unit, date, expected)
    return ok


def canonical_projection(spec: FeedSpec) -> list[Column]:
    """Canonical columns from a feed line (values not trimmed or recased)."""
    cols = [F.col(cell).alias(name) for name, cell in spec.canonical.items()]
    if spec.has_measurements:
        for value, _, date, _ in MEASUREMENTS:
            present = is_present(F.col(value))
            cols.append(F.when(present, F.round(F.col(value).try_cast("decimal(38,10)"), 2))
                        .try_cast("decimal(5,2)").alias(value))
        for value, _, date, _ in MEASUREMENTS:
            cols.append(parse_dd_mon_yy(F.col(date)).cast("timestamp").alias(date))
    return cols


def valid_canonical_lines(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Null tokens removed and invalid lines dropped; lineage kept."""
    return with_null_tokens(lines, spec).where(canonical_valid(spec))


def canonicalise(lines: DataFrame, spec: FeedSpec, scope: tuple[str, ...] = ("feed_file",),
                 lineage: tuple[str, ...] = (), columns: list[Column] | None = None) -> DataFrame:
    """One canonical row per (scope, identifier as given): the valid line with the smallest line number.

    ``lineage`` names further columns of that line to keep. ``columns`` are the canonical columns wanted besides
    the identifier, all by default; a caller that needs few of them spares the shuffle the others.

    ``min`` is an aggregate, so Spark combines map-side before the shuffle: a
    placeholder identifier on a tenth of all lines costs one row per task, not
    one giant window partition. The line's place comes first in the row it takes
    the smallest of, so that no value is shuffled twice.
    """
    valid = valid_canonical_lines(lines, spec)
    patient = F.struct(*(columns or canonical_projection(spec))).dropFields("nhs_number").alias("patient")
    row = F.struct("line_no", "row_id", patient, *[c for c in lineage if c != "line_no"])
    key = spec.canonical["nhs_number"]
    kept = valid.groupBy(*scope, F.col(key).alias("_key")).agg(F.min(row).alias("r"))
    return kept.select(*scope, F.col("_key").alias("nhs_number"), "r.patient.*", F.col("r.row_id").alias("source_row_id"), *[f"r.{c}" for c in lineage])


def find_conflicts(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Later valid lines whose fields differ from the kept line of their (file, identifier).

    Compared null-safe, as exact text: every canonical field except the
    identifier, and for GP the measurement values and their dates.
    """
    valid = valid_canonical_lines(lines, spec)
    key = spec.canonical["nhs_number"]
    fields = [c for n, c in spec.canonical.items() if n != "nhs_number"]
    if spec.has_measurements:
        fields += [m[0] for m in MEASUREMENTS] + [m[2] for m in MEASUREMENTS]
    kept = valid.groupBy("feed_file", key).agg(
        F.min_by(F.struct(F.col("row_id").alias("kept_row_id"), *[F.col(f).alias(f"k_{f}") for f in fields]),
                 F.struct("line_no", "row_id")).alias("k")).select("feed_file", key, "k.*")
    joined = valid.select("row_id", "feed_file", key, *fields).join(kept, ["feed_file", key])
    same = F.lit(True)
    for f in fields:
        same = same & F.col(f).eqNullSafe(F.col(f"k_{f}"))
    return joined.where((F.col("row_id") != F.col("kept_row_id")) & ~same).select(
        "row_id", "kept_row_id", "feed_file", F.col(key).alias("nhs_number"))


def latest_measurements(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Latest valid height and weight per valid identifier across all files.

    Latest by observation date, then later arrival, then larger line number.
    The placeholder identifier is left out.
    """
    valid = valid_canonical_lines(lines, spec)
    key = clean_identifier(F.col(spec.canonical["nhs_number"]))
    rows = valid.select(key.alias("nhs_number"), "received_at", "line_no",
                        *[F.struct(F.round(F.col(v).try_cast("decimal(38,10)"), 2).try_cast("decimal(5,2)").alias("v"),
                                   parse_dd_mon_yy(F.col(d)).alias("d")).alias(v)
                          for v, _, d, _ in MEASUREMENTS],
                        *[is_present(F.col(v)).alias(f"has_{v}") for v, _, _, _ in MEASUREMENTS])
    rows = rows.where(F.col("nhs_number").isNotNull() & (F.col("nhs_number") != PLACEHOLDER_IDENTIFIER))
    aggs = []
    for v, _, _, _ in MEASUREMENTS:
        order = F.when(F.col(f"has_{v}"), F.struct(F.col(v)["d"], F.col("received_at"), F.col("line_no")))
        aggs.append(F.max_by(F.when(F.col(f"has_{v}"), F.col(v)), order).alias(v))
    per = rows.groupBy("nhs_number").agg(*aggs)
    return per.select("nhs_number", F.col("height_cm.v").alias("height_cm"), F.col("height_cm.d").alias("height_date"),
                      F.col("weight_kg.v").alias("weight_kg"), F.col("weight_kg.d").alias("weight_date"))


def first_clean_demographics(lines: DataFrame, spec: FeedSpec, as_of) -> DataFrame:
    """Per valid identifier (placeholder excluded): cleaned names and ISO birth date of its first line."""
    lines = with_null_tokens(lines, spec)
    given = spec.canonical["given_name"]
    family = spec.canonical["family_name"]
    dob_cell = F.col(spec.canonical["date_of_birth"])
    if spec.date_style == "dd-Mon-yy":
        dob = F.date_format(parse_dd_mon_yy(dob_cell, as_of), "yyyy-MM-dd")
    else:
        dob = clean_birth_date(dob_cell, as_of)
    rows = lines.select(clean_identifier(F.col(spec.canonical["nhs_number"])).alias("nhs_number"),
                        F.struct("received_at", "feed_file", "line_no").alias("o"),
                        F.struct(clean_name(F.col(given)).alias("given"), clean_name(F.col(family)).alias("family"),
                                 dob.alias("dob")).alias("v"))
    rows = rows.where(F.col("nhs_number").isNotNull() & (F.col("nhs_number") != PLACEHOLDER_IDENTIFIER))
    return rows.groupBy("nhs_number").agg(F.min_by("v", "o").alias("v")).select("nhs_number", "v.*")


def cross_feed_conflicts(gp: DataFrame, gp_spec: FeedSpec, sft: DataFrame, sft_spec: FeedSpec, as_of) -> DataFrame:
    """Identifiers in both feeds whose cleaned given name, family name or birth date differ."""
    a = first_clean_demographics(gp, gp_spec, as_of)
    b = first_clean_demographics(sft, sft_spec, as_of).select(
        "nhs_number", *[F.col(c).alias(f"s_{c}") for c in ("given", "family", "dob")])
    j = a.join(b, "nhs_number")
    out = j.select("nhs_number",
                   (~F.col("given").eqNullSafe(F.col("s_given"))).alias("name_differs"),
                   (~F.col("family").eqNullSafe(F.col("s_family"))).alias("family_differs"),
                   (~F.col("dob").eqNullSafe(F.col("s_dob"))).alias("dob_differs"))
    return out.where(F.col("name_differs") | F.col("family_differs") | F.col("dob_differs"))


IDENTITY_FIELDS = ("given_name", "family_name", "date_of_birth", "postcode")


def identity_records(lines: DataFrame, spec: FeedSpec, as_of) -> DataFrame:
    """Canonical rows of one feed with a valid identifier, cleaned for comparison, and ``source``: where each stands.

    ``source`` orders records by arrival, then feed, file and line. The placeholder identifier is left out.
    """
    # Lines without a usable identifier go first, so that they are not shuffled.
    usable = lines.where(clean_identifier(F.col(spec.canonical["nhs_number"])) != PLACEHOLDER_IDENTIFIER)
    rows = canonicalise(usable, spec, lineage=("received_at", "line_no"),
                        columns=[F.col(spec.canonical[c]).alias(c) for c in IDENTITY_FIELDS])
    born = F.col("date_of_birth")
    born = parse_dd_mon_yy(born, as_of) if spec.date_style == "dd-Mon-yy" else clean_birth_date(born, as_of).try_cast("date")
    return rows.select(
        normalise_identifier(F.col("nhs_number")).alias("nhs_number"), clean_name(F.col("given_name")).alias("given_name"),
        clean_name(F.col("family_name")).alias("family_name"), born.alias("date_of_birth"),
        clean_postcode(F.col("postcode")).alias("postcode"),
        F.struct("received_at", F.lit(spec.name).alias("feed"), "feed_file", "line_no",
                 F.col("source_row_id").alias("row_id")).alias("source"))


def resolve_patients(records: DataFrame) -> DataFrame:
    """One row per identifier: its first record whole, the number of records, and how many contradict the first.

    Equal records are counted together first. Records are shuffled once, by identifier, which serves both steps: an
    identifier has no more than one record per file and spelling, however many lines carry it.
    """
    versions = records.repartition("nhs_number").groupBy("nhs_number", *IDENTITY_FIELDS).agg(
        F.min("source").alias("source"), F.count(F.lit(1)).alias("n"))
    first = versions.groupBy("nhs_number").agg(F.min(F.struct("source", "n", *IDENTITY_FIELDS)).alias("f"), F.sum("n").alias("records"))
    return first.select("nhs_number", "f.source.feed", F.col("f.source.row_id").alias("source_row_id"),
                        *[f"f.{c}" for c in IDENTITY_FIELDS], "records", (F.col("records") - F.col("f.n")).alias("conflicts"))


def contradicting_records(records: DataFrame, resolved: DataFrame) -> DataFrame:
    """Each record that contradicts its resolved patient, with the names of the fields that differ."""
    first = resolved.where("conflicts > 0").select("nhs_number", *[F.col(c).alias(f"first_{c}") for c in IDENTITY_FIELDS])
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"first_{c}")), F.lit(c)) for c in IDENTITY_FIELDS]))
    return (records.join(first, "nhs_number").select("nhs_number", "source.feed", "source.row_id", differing.alias("fields"))
            .where(F.size("fields") > 0))
