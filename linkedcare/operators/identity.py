"""Identity resolution against the master patient index, and trace bookkeeping.

Requests are cleaned, then matched exactly against verified index rows. A
null request field is a wildcard; a null index field never equals a given
value. Written literally that condition has no equality key and Spark would
plan a nested-loop join, so the match is split on whether the request has an
identifier: such requests join on (identifier, birth date), the others on all
five demographics. Every searchable request is in exactly one part, so the
union is exact and both parts are hash joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkedcare.functions.demographics import clean_birth_date, clean_name, clean_postcode, clean_sex
from linkedcare.functions.identifiers import clean_identifier

# request field -> index field
FIELD_MAP = {"nhs_number": "nhs_number", "dob": "date_of_birth", "postcode": "postcode",
             "first_name": "given_name", "last_name": "family_name", "sex": "sex"}

# Columns of a trace request file, in order: seven filled, sixteen always null.
TRACE_FILLED = ("UNIQUE_REFERENCE", "NHS_NO", "FAMILY_NAME", "GIVEN_NAME", "GENDER", "DATE_OF_BIRTH", "POSTCODE")
TRACE_EMPTY = ("OTHER_GIVEN_NAME", "DATE_OF_DEATH", "ADDRESS_LINE1", "ADDRESS_LINE2", "ADDRESS_LINE3",
               "ADDRESS_LINE4", "ADDRESS_LINE5", "ADDRESS_DATE", "GP_PRACTICE_CODE", "NHAIS_POSTING_ID",
               "AS_AT_DATE", "LOCAL_PATIENT_ID", "INTERNAL_ID", "TELEPHONE_NUMBER", "MOBILE_NUMBER",
               "EMAIL_ADDRESS")


def clean_requests(requests: DataFrame, as_of) -> DataFrame:
    """Standardise request fields; invalid values become null and rows stay."""
    missing = [c for c in FIELD_MAP if c not in requests.columns]
    if missing:
        raise ValueError(f"missing request columns: {', '.join(missing)}")
    return requests.withColumns({
        "nhs_number": clean_identifier(F.col("nhs_number")),
        "dob": clean_birth_date(F.col("dob"), as_of),
        "postcode": clean_postcode(F.col("postcode")),
        "first_name": clean_name(F.col("first_name")),
        "last_name": clean_name(F.col("last_name")),
        "sex": clean_sex(F.col("sex")),
    })


def searchable(prefix: str = "") -> Column:
    """Identifier and birth date, or birth date, postcode, both names and sex."""
    c = {k: F.col(prefix + k) for k in FIELD_MAP}
    by_id = c["nhs_number"].isNotNull() & c["dob"].isNotNull()
    by_demo = (c["dob"].isNotNull() & c["postcode"].isNotNull() & c["first_name"].isNotNull()
               & c["last_name"].isNotNull() & c["sex"].isNotNull())
    return by_id | by_demo


def _wildcard(req: str, idx: str) -> Column:
    return F.col(f"r_{req}").isNull() | (F.col(f"r_{req}") == F.col(f"i_{idx}"))


def match_pairs(cleaned: DataFrame, index: DataFrame, key: str = "request_id") -> DataFrame:
    """(request key, patient_id) for every verified index row agreeing on every non-null request field."""
    req = cleaned.where(searchable()).select(F.col(key).alias("_rk"), *[F.col(k).alias(f"r_{k}") for k in FIELD_MAP])
    idx = index.where(F.col("verified")).select("patient_id", *[F.col(v).alias(f"i_{v}") for v in set(FIELD_MAP.values())])
    with_id = req.where(F.col("r_nhs_number").isNotNull())
    cond1 = ((F.col("r_nhs_number") == F.col("i_nhs_number")) & (F.col("r_dob") == F.col("i_date_of_birth"))
             & _wildcard("postcode", "postcode") & _wildcard("first_name", "given_name")
             & _wildcard("last_name", "family_name") & _wildcard("sex", "sex"))
    part1 = with_id.join(idx, cond1).select("_rk", "patient_id")
    without = req.where(F.col("r_nhs_number").isNull())
    cond2 = F.lit(True)
    for r, i in FIELD_MAP.items():
        if r != "nhs_number":
            cond2 = cond2 & (F.col(f"r_{r}") == F.col(f"i_{i}"))
    part2 = without.join(idx, cond2).select("_rk", "patient_id")
    return part1.unionByName(part2).withColumnRenamed("_rk", key)


def match_exact(requests: DataFrame, index: DataFrame, as_of, key: str = "request_id") -> DataFrame:
    """Per request: ascending ids of matching verified patients; ``[]`` when unsearchable or none."""
    cleaned = clean_requests(requests, as_of)
    pairs = match_pairs(cleaned, index, key)
    lists = pairs.groupBy(key).agg(F.sort_array(F.collect_set("patient_id")).alias("matched"))
    out = cleaned.select(key).join(lists, key, "left")
    return out.select(key, F.coalesce("matched", F.array().cast("array<bigint>")).alias("matched"))


def assign_new_ids(rows: DataFrame, order: str, start_after: Column, bucket_size: int = 1 << 20) -> DataFrame:
    """Add ``new_id``: consecutive ids after ``start_after``, in ``order`` (a unique long column).

    Rows are bucketed by ``order``, and buckets by their number, ``bucket_size`` to a group. Rows are
    numbered within their bucket, and counts are summed up within a group and over all groups. So also
    with sparse or hashed ids no task has to sort all rows.
    """
    b = rows.withColumn("_bucket", F.expr(f"`{order}` div {bucket_size}")).withColumn(
        "_group", F.expr(f"_bucket div {bucket_size}"))
    counts = b.groupBy("_group", "_bucket").agg(F.count(F.lit(1)).alias("_n"))

    def earlier(window):
        return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    groups = counts.groupBy("_group").agg(F.sum("_n").alias("_n")).select(
        "_group", earlier(Window.orderBy("_group")).alias("_groups_before"))
    offsets = counts.withColumn("_before", earlier(Window.partitionBy("_group").orderBy("_bucket"))).join(groups, "_group")
    offsets = offsets.select("_bucket", "_group", (F.col("_before") + F.col("_groups_before")).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("_group", "_bucket").orderBy(order))
    return b.join(offsets, ["_group", "_bucket"]).withColumn(
        "new_id", (start_after + F.col("_offset") + rank).cast("bigint")).drop("_bucket", "_group", "_offset")


def match_patients(requests: DataFrame, index: DataFrame, as_of, key: str = "request_id",
                   order: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Resolve requests and register newcomers.

    Returns (results, new index rows). Results carry ``outcome`` (unsearchable,
    single, multiple, new), ``matched`` and ``patient_ids``: the matches, one
    fresh id for a searchable request with none (repeats get separate ids), or
    ``[]``. New rows are unverified and hold the cleaned fields. Empty input is
    an error for a caller to check; missing columns raise here.
    """
    return match_cleaned(clean_requests(requests, as_of), index, key, order)


def match_cleaned(cleaned: DataFrame, index: DataFrame, key: str = "request_id", order: str | None = None) -> tuple[DataFrame, DataFrame]:
    """:func:`match_patients` for requests that :func:`clean_requests` has standardised."""
    cleaned = cleaned.withColumn("_searchable", searchable())
    pairs = match_pairs(cleaned, index, key)
    lists = pairs.groupBy(key).agg(F.sort_array(F.collect_set("patient_id")).alias("matched"))
    res = cleaned.join(lists, key, "left").withColumn(
        "matched", F.coalesce("matched", F.array().cast("array<bigint>")))
    res = res.withColumn("outcome", F.when(~F.col("_searchable"), "unsearchable")
                         .when(F.size("matched") == 0, "new")
                         .when(F.size("matched") == 1, "single").otherwise("multiple"))
    max_id = index.agg(F.max("patient_id")).scalar()
    fresh = assign_new_ids(res.where(F.col("outcome") == "new").select(key), order or key,
                           F.coalesce(max_id, F.lit(0)))
    res = res.join(fresh, key, "left").withColumn(
        "patient_ids", F.when(F.col("outcome") == "new", F.array("new_id")).otherwise(F.col("matched")))
    new_rows = res.where(F.col("outcome") == "new").select(
        F.col("new_id").alias("patient_id"),
        *[F.col(r).alias(i) for r, i in FIELD_MAP.items()],
        F.lit(False).alias("verified"))
    results = res.drop("_searchable", "new_id")
    return results, new_rows


def match_summary(results: DataFrame) -> DataFrame:
    """Total requests, and those with one, several or no patient ids (no ids means unsearchable)."""
    n = F.size("patient_ids")
    return results.agg(F.count(F.lit(1)).alias("total"), F.count_if(n == 1).alias("single"),
                       F.count_if(n >= 2).alias("multiple"), F.count_if(n == 0).alias("zero"))


def find_untraced(index: DataFrame, status: DataFrame) -> DataFrame:
    """Unverified index patients with no trace-status row."""
    return index.where(~F.col("verified")).join(status.select("patient_id"), "patient_id", "left_anti")


def drop_ambiguous(df: DataFrame, key: str) -> DataFrame:
    """Drop every row whose key occurs more than once (counted with a map-side aggregate)."""
    once = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).select(key)
    return df.join(once, key, "left_semi")


def traceable() -> Column:
    """Identifier and birth date, or birth date, postcode, both names and sex (index field names)."""
    c = F.col
    return ((c("nhs_number").isNotNull() & c("date_of_birth").isNotNull())
            | (c("date_of_birth").isNotNull() & c("postcode").isNotNull() & c("given_name").isNotNull()
               & c("family_name").isNotNull() & c("sex").isNotNull()))


def trace_request(patients: DataFrame, full: bool = True) -> DataFrame:
    """Trace request rows: seven filled columns copied unchanged, then sixteen null ones."""
    cols = [F.col("patient_id").cast("string").alias("UNIQUE_REFERENCE"), F.col("nhs_number").alias("NHS_NO"),
            F.col("family_name").alias("FAMILY_NAME"), F.col("given_name").alias("GIVEN_NAME"),
            F.col("sex").alias("GENDER"), F.col("date_of_birth").alias("DATE_OF_BIRTH"),
            F.col("postcode").alias("POSTCODE")]
    if full:
        cols += [F.lit(None).cast("string").alias(c) for c in TRACE_EMPTY]
    return patients.select(*cols)


def prepare_trace_batch(index: DataFrame, status: DataFrame, run_ts) -> tuple[DataFrame, DataFrame]:
    """(request rows, new trace-status rows) for unverified, untraced, unambiguous, traceable patients.

    Only requested ids are marked submitted; existing status rows are untouched.
    """
    candidates = drop_ambiguous(find_untraced(index, status), "patient_id").where(traceable())
    request = trace_request(candidates)
    submitted = candidates.select("patient_id", F.lit(run_ts).cast("timestamp").alias("submitted_at"),
                                  F.lit(None).cast("timestamp").alias("completed_at"))
    return request, submitted


def mark_submitted(status: DataFrame, submitted: DataFrame) -> DataFrame:
    """Insert status rows for ids not yet present; existing rows are untouched."""
    new = submitted.join(status.select("patient_id"), "patient_id", "left_anti")
    return status.unionByName(new.select(*status.columns))


def mark_completed(status: DataFrame, responses: DataFrame) -> DataFrame:
    """Set ``completed_at`` for status rows with a response; never insert."""
    resp = responses.groupBy("patient_id").agg(F.max("completed_at").alias("_done"))
    out = status.join(resp, "patient_id", "left")
    return out.select("patient_id", "submitted_at",
                      F.when(F.col("_done").isNotNull(), F.col("_done")).otherwise(F.col("completed_at"))
                      .alias("completed_at"))


def trace_backlog(index: DataFrame, status: DataFrame) -> DataFrame:
    """Monthly counts of unverified patients by trace state (untraced, submitted, completed)."""
    s = status.select("patient_id", F.lit(True).alias("_has"), "completed_at")
    j = index.where(~F.col("verified")).select("patient_id", "created_at").join(s, "patient_id", "left")
    state = (F.when(F.col("_has").isNull(), "untraced")
             .when(F.col("completed_at").isNull(), "submitted").otherwise("completed"))
    return (j.select(F.trunc("created_at", "month").alias("month"), state.alias("state"))
            .groupBy("month", "state").agg(F.count(F.lit(1)).alias("patients")))


def trace_answers(index: DataFrame, status: DataFrame, responses: DataFrame) -> DataFrame:
    """The last answer for each unverified patient whose trace was submitted.

    ``traced_nhs_number`` is null unless that answer found a valid identifier.
    """
    asked = index.where(~F.col("verified")).join(status, "patient_id", "left_semi").select("patient_id")
    last = responses.groupBy("patient_id").agg(F.max_by(
        F.struct("result", "nhs_number"), F.struct("responded_at", "response_id")).alias("answer"))
    found = F.when(F.col("answer.result") == "found", clean_identifier(F.col("answer.nhs_number")))
    return last.join(asked, "patient_id").select("patient_id", found.alias("traced_nhs_number"))


def apply_trace_results(index: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Promote, merge or reject unverified patients from trace responses.

    Returns (actions ``patient_id, action, target_patient_id``, new index).
    ``merge``: a verified patient already holds the traced identifier; the
    unverified row is removed and its id remapped to the smallest such patient.
    ``promote``: the identifier is confirmed and nobody verified holds it; the row
    becomes verified with that identifier. Of several such rows with one identifier
    the smallest id is promoted and the others merge into it. ``reject``: the trace
    found nothing.
    """
    holders = (index.where(F.col("verified") & F.col("nhs_number").isNotNull())
               .groupBy(F.col("nhs_number").alias("traced_nhs_number")).agg(F.min("patient_id").alias("_holder")))
    first = (responses.where(F.col("traced_nhs_number").isNotNull()).groupBy("traced_nhs_number")
             .agg(F.min("patient_id").alias("_first")))
    r = (responses.join(holders, "traced_nhs_number", "left").join(first, "traced_nhs_number", "left")
         .withColumn("_holder", F.coalesce("_holder", "_first")))
    action = (F.when(F.col("traced_nhs_number").isNull(), "reject")
              .when(F.col("_holder") != F.col("patient_id"), "merge").otherwise("promote"))
    actions = r.select("patient_id", action.alias("action"),
                       F.when(action == "merge", F.col("_holder"))
                       .when(action == "promote", F.col("patient_id")).alias("target_patient_id"),
                       "traced_nhs_number")
    merged = actions.where(F.col("action") == "merge").select("patient_id")
    promoted = actions.where(F.col("action") == "promote").select("patient_id", F.col("traced_nhs_number").alias("_id"))
    new_index = (index.join(merged, "patient_id", "left_anti").join(promoted, "patient_id", "left")
                 .withColumns({"verified": F.col("verified") | F.col("_id").isNotNull(),
                               "nhs_number": F.coalesce(F.col("_id"), F.col("nhs_number"))}).drop("_id"))
    return actions.drop("traced_nhs_number"), new_index
