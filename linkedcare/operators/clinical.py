"""Observation standardisation, refined patients, BMI and its classification.

Definitions (standard units, classification ranges) are tiny, fixed tables;
ranges are applied as an ordered array per definition and picked in a
projection, so classifying is a broadcast lookup with no shuffle.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkedcare.functions.dates import _as_date, age_years, parse_iso_ymd, parse_timestamp_text
from linkedcare.functions.units import convert
from linkedcare.operators.terminology import LOINC, SNOMED, last_mapping
from linkedcare.sources.documents import document_fields, observations, parse_documents

BODY_HEIGHT = "50373000"   # SNOMED CT body height
BODY_WEIGHT = "27113001"   # SNOMED CT body weight
MALE = "248153007"         # SNOMED CT male
FEMALE = "248152002"       # SNOMED CT female
LOINC_TO_SNOMED = "map/loinc-to-snomed"
ADULT_BMI = "adult-bmi-clinical"
CHILD_BMI = "child-bmi-clinical"
CHILD_BMI_SURVEILLANCE = "child-bmi-surveillance"
ADULT_AGE = 18


def standard_units(ranges: DataFrame) -> DataFrame:
    """Per (system, code): unit of the first unit definition, by definition id then ordinal."""
    units = ranges.where(F.col("unit").isNotNull()).dropDuplicates(["definition_id", "ordinal"])
    return units.groupBy("code_system", "code").agg(
        F.min_by("unit", F.struct("definition_id", "ordinal")).alias("std_unit"))


def attach_standard_unit(codes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Standard unit for each SNOMED code in ``codes`` (column ``code``); null when none."""
    units = standard_units(ranges).where(F.col("code_system") == SNOMED).select("code", F.col("std_unit").alias("unit"))
    return codes.join(units, "code", "left").select("code", "unit")


def valid_documents(docs: DataFrame) -> DataFrame:
    """Parsed documents that pass the inbound schema, with their flat fields."""
    return document_fields(parse_documents(docs).where("valid"))


def standardise_observations(parsed_valid: DataFrame, concept_maps: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row per observation: SNOMED code, raw and standardised value, and a failure reason.

    LOINC codes translate through the last listed mapping when it targets
    SNOMED CT; SNOMED codes stay; others have no mapping. Values convert to the
    code's standard unit. Reasons: ``no_mapping``, ``no_unit``, ``unit_mismatch``.
    """
    obs = observations(parsed_valid)
    mapping = last_mapping(concept_maps, LOINC_TO_SNOMED, SNOMED).where(F.col("code_system") == LOINC).select(
        F.col("code").alias("type"), F.col("target_code").alias("_mapped"))
    units = standard_units(ranges).where(F.col("code_system") == SNOMED).select(
        F.col("code").alias("snomed_code"), "std_unit")
    o = obs.join(mapping, "type", "left")
    snomed = (F.when(F.col("type_code_system") == SNOMED, F.col("type"))
              .when(F.col("type_code_system") == LOINC, F.col("_mapped")))
    o = o.withColumn("snomed_code", snomed).join(units, "snomed_code", "left")
    std = convert(F.col("value"), F.col("unit"), F.col("std_unit"))
    reason = (F.when(F.col("snomed_code").isNull(), "no_mapping")
              .when(F.col("std_unit").isNull(), "no_unit")
              .when(std.isNull(), "unit_mismatch"))
    return o.select("doc_id", "position", "snomed_code", F.col("value").alias("raw_value"),
                    F.when(reason.isNull(), std).alias("std_value"), reason.alias("reason"),
                    parse_timestamp_text(F.col("observation_time")).alias("observation_time"))


def pivot_observations(docs_valid: DataFrame, standardised: DataFrame) -> DataFrame:
    """One row per valid document: last converted height and weight (by position) with times."""
    ok = standardised.where(F.col("std_value").isNotNull())
    per = ok.groupBy("doc_id").agg(*[
        F.max_by(F.when(F.col("snomed_code") == code, F.struct(F.col("std_value").alias("v"),
                                                               F.col("observation_time").alias("t"))),
                 F.when(F.col("snomed_code") == code, F.col("position"))).alias(name)
        for code, name in ((BODY_HEIGHT, "h"), (BODY_WEIGHT, "w"))])
    out = docs_valid.join(per, "doc_id", "left")
    return out.select("doc_id", "patient_id", "dob_text", "received_at", "ethnicity_code", "ethnicity_code_system",
                      "sex_code", "sex_code_system",
                      F.col("h.v").alias("height_cm"), F.col("w.v").alias("weight_kg"),
                      F.col("h.t").alias("height_observation_time"), F.col("w.t").alias("weight_observation_time"))


def latest_per_patient(docs_valid: DataFrame) -> DataFrame:
    """The latest valid document per patient (received_at, then doc_id)."""
    kept = docs_valid.groupBy("patient_id").agg(F.max_by("doc_id", F.struct("received_at", "doc_id")).alias("doc_id"))
    return docs_valid.join(kept, ["patient_id", "doc_id"], "left_semi")


def _measure(c: Column) -> Column:
    """The value to 2 places; null when it is 1000 or more, or has no such form at all."""
    rounded = F.round(c.try_cast("decimal(38,10)"), 2)
    return F.when(rounded < 1000, rounded).try_cast("decimal(5,2)")


def refine(pivoted_latest: DataFrame) -> DataFrame:
    """Refined rows: typed birth date, flattened codes, measurements to 2 places (1000 and over left out)."""
    return pivoted_latest.select(
        "patient_id", parse_iso_ymd(F.col("dob_text")).alias("dob"),
        "ethnicity_code", "ethnicity_code_system", "sex_code", "sex_code_system",
        _measure(F.col("height_cm")).alias("height_cm"), _measure(F.col("weight_kg")).alias("weight_kg"),
        F.col("height_observation_time").cast("timestamp").alias("height_observation_time"),
        F.col("weight_observation_time").cast("timestamp").alias("weight_observation_time"))


def measured_codes(concept_maps: DataFrame, ranges: DataFrame) -> Column:
    """What an observation measures: a map from ``<system>|<code>`` to the SNOMED code and its standard unit.

    It holds only codes for height and weight, SNOMED or mapped to it, so it stays small whatever the map holds.
    """
    units = standard_units(ranges).where((F.col("code_system") == SNOMED) & F.col("code").isin(BODY_HEIGHT, BODY_WEIGHT))
    mapped = last_mapping(concept_maps, LOINC_TO_SNOMED, SNOMED).where(F.col("code_system") == LOINC).select(
        F.lit(LOINC).alias("system"), F.col("code").alias("own"), F.col("target_code").alias("code"))
    codes = units.select(F.lit(SNOMED).alias("system"), F.col("code").alias("own"), "code").unionByName(mapped)
    entry = F.struct(F.concat_ws("|", "system", "own"), F.struct("code", "std_unit"))
    return codes.join(units.select("code", "std_unit"), "code").agg(F.map_from_entries(F.collect_list(entry))).scalar()


def measured_documents(docs_valid: DataFrame, concept_maps: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add each document's last converted height and weight with their times, worked out within the row."""
    def converted(o: Column) -> Column:
        what = F.try_element_at("_codes", F.concat_ws("|", F.try_variant_get(o, "$.type_code_system", "string"), F.try_variant_get(o, "$.type", "string")))
        value = convert(F.try_variant_get(o, "$.value", "double"), F.try_variant_get(o, "$.unit", "string"), what["std_unit"])
        return F.struct(what["code"].alias("code"), value.alias("value"), F.try_variant_get(o, "$.observation_time", "string").alias("time"))

    found = F.transform(F.try_variant_get("v", "$.observations", "array<variant>"), converted)
    rows = docs_valid.withColumn("_codes", measured_codes(concept_maps, ranges)).withColumn("_found", found)

    def last(code: str) -> Column:
        return F.try_element_at(F.filter("_found", lambda o: (o["code"] == code) & o["value"].isNotNull()), F.lit(-1))

    rows = rows.withColumns({"_height": last(BODY_HEIGHT), "_weight": last(BODY_WEIGHT)})
    return rows.withColumns({
        "height_cm": F.col("_height.value"), "height_observation_time": parse_timestamp_text(F.col("_height.time")),
        "weight_kg": F.col("_weight.value"), "weight_observation_time": parse_timestamp_text(F.col("_weight.time")),
    }).drop("_codes", "_found", "_height", "_weight")


def latest_documents(docs: DataFrame, concept_maps: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each patient's latest valid document (received_at, then doc_id), flat, with height and weight.

    One scan and one shuffle of flat rows: documents are parsed, checked and measured where they are read.
    """
    valid = measured_documents(valid_documents(docs), concept_maps, ranges)
    fields = [c for c in valid.columns if c not in ("patient_id", "v", "body", "parseable", "valid", "source_file")]
    kept = valid.groupBy("patient_id").agg(F.max_by(F.struct(*fields), F.struct("received_at", "doc_id")).alias("d"))
    return kept.select("patient_id", "d.*")


def refine_patients(docs: DataFrame, concept_maps: DataFrame, ranges: DataFrame) -> DataFrame:
    """Documents to one refined row per patient, from each patient's latest valid document."""
    return refine(latest_documents(docs, concept_maps, ranges))


def bmi_value(weight_kg: Column, height_cm: Column) -> Column:
    """kg / (cm / 100)^2 in double precision; null when either is null or zero."""
    w, h = weight_kg.cast("double"), height_cm.cast("double")
    return F.when((w != 0) & (h != 0), w / F.pow(h / 100.0, 2))


def normal_cdf(z: Column, terms: int = 200) -> Column:
    """Standard normal CDF to double precision (Marsaglia's series).

    ``0.5 + phi(z) * sum z^(2n+1) / (2n+1)!!``; all terms share a sign, so there
    is no cancellation. Beyond |z| = 9 the value is 0 or 1 to double precision.
    """
    acc = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.struct(z.alias("t"), z.alias("s")),
        lambda a, n: F.struct((a["t"] * z * z / (n * 2 + 1)).alias("t"), (a["s"] + a["t"] * z * z / (n * 2 + 1)).alias("s")),
        lambda a: a["s"])
    series = 0.5 + F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * acc
    return F.when(z.isNull(), F.lit(None)).when(z > 9, F.lit(1.0)).when(z < -9, F.lit(0.0)).otherwise(F.least(F.greatest(series, F.lit(0.0)), F.lit(1.0)))


def formula_lms(sex_code: Column, age: Column) -> tuple[Column, Column, Column]:
    """Stand-in BMI-for-age LMS parameters defined by formula (not a published growth reference).

    Male: L = -1.6, M = 15.2 + 0.28 * max(0, t - 5), S = 0.085.
    Female: L = -1.4, M = 15.0 + 0.30 * max(0, t - 5), S = 0.09. Other sexes: null.
    Pass a real reference through :func:`table_lms` where one is licensed.
    """
    older = F.greatest(age - 5, F.lit(0.0))
    male, female = sex_code == MALE, sex_code == FEMALE
    lam = F.when(male, -1.6).when(female, -1.4)
    mu = F.when(male, 15.2 + 0.28 * older).when(female, 15.0 + 0.30 * older)
    sigma = F.when(male, 0.085).when(female, 0.09)
    return lam, mu, sigma


def table_lms(growth: DataFrame, most_rows: int = 10_000):
    """LMS parameters from a growth reference: ``growth`` has ``sex_code, age`` (years), ``l, m, s``.

    Between two listed ages the parameters lie on the line between theirs; at a listed age they are its own.
    Below the first and above the last age of a sex, and for other sexes, they are null. References list some
    hundred ages, so the table becomes a constant of the query; one with more than ``most_rows`` rows is an error.
    """
    points: dict = {}
    rows = growth.select("sex_code", *[F.col(c).cast("double").alias(c) for c in ("age", "l", "m", "s")]).limit(most_rows + 1).collect()
    if len(rows) > most_rows:
        raise ValueError(f"a growth reference of more than {most_rows} rows")
    for r in sorted(rows, key=lambda r: r.age):
        points.setdefault(r.sex_code, []).append(F.struct(*[F.lit(r[c]).alias(c) for c in ("age", "l", "m", "s")]))

    def parameters(sex_code: Column, age: Column) -> tuple[Column, ...]:
        listed = F.lit(None).cast("array<struct<age:double,l:double,m:double,s:double>>")
        for sex, entries in points.items():
            listed = F.when(sex_code == sex, F.array(*entries)).otherwise(listed)
        below = F.try_element_at(F.filter(listed, lambda p: p["age"] <= age), F.lit(-1))
        above = F.get(F.filter(listed, lambda p: p["age"] >= age), 0)
        share = F.when(above["age"] == below["age"], 0.0).otherwise((age - below["age"]) / (above["age"] - below["age"]))
        return tuple(below[c] + share * (above[c] - below[c]) for c in ("l", "m", "s"))

    return parameters


def lms_centile(x: Column, lam: Column, mu: Column, sigma: Column) -> Column:
    """Centile of ``x`` under LMS parameters (Cole and Green, 1992)."""
    z = F.when(lam == 0, F.log(x / mu) / sigma).otherwise((F.pow(x / mu, lam) - 1) / (lam * sigma))
    return 100.0 * normal_cdf(z)


def exact_age(dob: Column, as_of) -> Column:
    """Age in years as exact days / 365.25."""
    return F.datediff(_as_date(as_of), dob) / 365.25


def child_bmi_centile(refined: DataFrame, as_of, lms=formula_lms) -> DataFrame:
    """BMI-for-age centile of children (under 18 at ``as_of``) with height and weight."""
    kids = refined.where((age_years(F.col("dob"), as_of) < ADULT_AGE) & (F.col("height_cm") != 0)
                         & (F.col("weight_kg") != 0))
    bmi = bmi_value(F.col("weight_kg"), F.col("height_cm"))
    kids = kids.withColumn("bmi", bmi).where(F.col("bmi").isNotNull())
    lam, mu, sigma = lms(F.col("sex_code"), exact_age(F.col("dob"), as_of))
    return kids.select("patient_id", "bmi", lms_centile(F.col("bmi"), lam, mu, sigma).alias("centile"))


def range_table(ranges: DataFrame, definition_id: str) -> DataFrame:
    """One row: the definition's ranges as an array ordered by ordinal (low, high, category, system, population)."""
    rows = ranges.where(F.col("definition_id") == definition_id).dropDuplicates(["definition_id", "ordinal"])
    return rows.agg(F.sort_array(F.collect_list(F.struct(
        "ordinal", "low", "high", "category_code", "category_system", "applies_system", "applies_codes"))).alias("rs"))


def ranges_scalar(ranges: DataFrame, definition_id: str) -> Column:
    """The definition's ordered ranges as a scalar subquery (evaluated once per query, no join)."""
    return range_table(ranges, definition_id).scalar()


def pick_range(rs: Column, x: Column, system: Column | None = None, code: Column | None = None) -> Column:
    """First range, in listed order, with low <= x <= high (open when an end is null), as a struct or null.

    With ``system``/``code``, only ranges whose population lists that code count.
    """
    def holds(r):
        ok = (r["low"].isNull() | (r["low"] <= x)) & (r["high"].isNull() | (x <= r["high"]))
        if system is not None:
            ok = ok & (r["applies_system"] == system) & F.coalesce(F.array_contains(r["applies_codes"], code), F.lit(False))
        return F.coalesce(ok, F.lit(False))
    return F.get(F.filter(rs, holds), 0)


def classify_adult_bmi(refined: DataFrame, ranges: DataFrame, as_of) -> DataFrame:
    """Adults with a BMI: category from the first range of their ethnicity's population that holds it."""
    adults = refined.where(age_years(F.col("dob"), as_of) >= ADULT_AGE).withColumn(
        "bmi", bmi_value(F.col("weight_kg"), F.col("height_cm"))).where(F.col("bmi").isNotNull())
    adults = adults.withColumn("rs", ranges_scalar(ranges, ADULT_BMI))
    hit = pick_range(F.col("rs"), F.col("bmi"), F.col("ethnicity_code_system"), F.col("ethnicity_code"))
    return adults.select("patient_id", "bmi", hit["category_code"].alias("category"))


def classify_child_bmi(centiles: DataFrame, ranges: DataFrame) -> DataFrame:
    """Clinical and surveillance categories of children with a centile."""
    c = centiles.where(F.col("centile").isNotNull())
    j = c.withColumns({"rc": ranges_scalar(ranges, CHILD_BMI),
                       "rsv": ranges_scalar(ranges, CHILD_BMI_SURVEILLANCE)})
    return j.select("patient_id",
                    pick_range(F.col("rc"), F.col("centile"))["category_code"].alias("clinical"),
                    pick_range(F.col("rsv"), F.col("centile"))["category_code"].alias("surveillance"))


def derive_bmi(refined: DataFrame, ranges: DataFrame, as_of, lms=formula_lms) -> DataFrame:
    """BMI (2 places), clinical category and calculation time per refined patient.

    Adults use their ethnicity population's ranges; children their BMI-for-age
    centile against the child ranges. Classified on the unrounded BMI.
    """
    age = age_years(F.col("dob"), as_of)
    bmi = bmi_value(F.col("weight_kg"), F.col("height_cm"))
    lam, mu, sigma = lms(F.col("sex_code"), exact_age(F.col("dob"), as_of))
    x = refined.withColumns({"_age": age, "_bmi": bmi})
    x = x.withColumn("_centile", F.when((F.col("_age") < ADULT_AGE) & F.col("_bmi").isNotNull(),
                                        lms_centile(F.col("_bmi"), lam, mu, sigma)))
    x = x.withColumns({"ra": ranges_scalar(ranges, ADULT_BMI), "rc": ranges_scalar(ranges, CHILD_BMI)})
    adult_hit = pick_range(F.col("ra"), F.col("_bmi"), F.col("ethnicity_code_system"), F.col("ethnicity_code"))
    child_hit = pick_range(F.col("rc"), F.col("_centile"))
    hit = (F.when(F.col("_bmi").isNull() | F.col("_age").isNull(), F.lit(None))
           .when(F.col("_age") >= ADULT_AGE, adult_hit).otherwise(child_hit))
    x = x.withColumn("_hit", hit)
    calc = F.lit(dt.datetime.combine(_date(as_of), dt.time())).cast("timestamp")
    x = x.drop("ra", "rc")
    return x.select("patient_id",
                    F.round(F.col("_bmi").cast("decimal(38,10)"), 2).try_cast("decimal(5,2)").alias("bmi"),
                    F.col("_hit.category_code").alias("bmi_category"),
                    F.col("_hit.category_system").alias("bmi_category_system"),
                    F.when(F.col("_bmi").isNotNull(), calc).alias("bmi_calculation_time"))


def _date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def age_band(age: Column) -> Column:
    return (F.when(age.isNull(), "unknown").when(age < 18, "0-17").when(age < 40, "18-39")
            .when(age < 65, "40-64").otherwise("65+"))


def count_by_bands(derived: DataFrame, refined: DataFrame, as_of) -> DataFrame:
    """Patients per BMI category and per age band, in one pass over the derived rows."""
    j = derived.select("patient_id", "bmi_category").join(refined.select("patient_id", "dob"), "patient_id", "left")
    pairs = F.array(F.struct(F.lit("category").alias("k"), F.coalesce("bmi_category", F.lit("none")).alias("b")),
                    F.struct(F.lit("age").alias("k"), age_band(age_years(F.col("dob"), as_of)).alias("b")))
    return (j.select(F.explode(pairs).alias("p")).groupBy(F.col("p.k").alias("band_kind"), F.col("p.b").alias("band"))
            .agg(F.count(F.lit(1)).alias("patients")))


def bmi_by_ethnicity(classified: DataFrame, refined: DataFrame) -> DataFrame:
    """Adult patients per (ethnicity, category), with a subtotal row per ethnicity (category null, is_total)."""
    j = classified.select("patient_id", "category").join(
        refined.select("patient_id", "ethnicity_code"), "patient_id", "left")
    r = j.rollup("ethnicity_code", "category").agg(
        F.count(F.lit(1)).alias("patients"), F.grouping("category").alias("_gc"), F.grouping("ethnicity_code").alias("_ge"))
    return r.where(F.col("_ge") == 0).select("ethnicity_code", "category", (F.col("_gc") == 1).alias("is_total"),
                                             "patients")
