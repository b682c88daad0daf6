"""Jobs over a folder of Parquet tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

These are the entry points a scheduler runs. Each reads only the tables it
needs (Spark prunes columns and pushes filters into the scans) and hands the
work to the operators. Configuration a deployment would supply (keys, the
reference date, map ids) is gathered at the top of the module.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.operators import canonical, clinical, cohort, deprivation, identity, intake, linkage, pseudonyms, quality, terminology
from linkedcare.plans import feed_runs
from linkedcare.session import fresh_folder
from linkedcare.sources import archives, terminology_files
from linkedcare.sources.commits import CommitLog
from linkedcare.sources.feeds import GP_FEED, SFT_FEED, complete_flag, with_null_tokens
from linkedcare.sources.tables import read_table

# Reference date for ages, birth-date checks and calculation times.
AS_OF = dt.date(2025, 7, 1)
# Development key ring: version -> 32-byte AES-SIV key; v2 is current. Real keys come from a secret store.
DEV_KEYS = {"v1": b"0" * 32, "v2": b"1" * 32}
COHORT_KEY_VERSION = "v1"
MASTER_KEY = b"example-master-key"             # HMAC key for permanent master ids
MASTER_SALT = "example-salt"                   # salt of the older salted-hash master id
RECIPIENT_SECRET = b"example-recipient-secret"  # HMAC key for per-recipient ids
RECIPIENT_SYSTEMS = ["research", "audit"]
ETHNIC_2001 = "urn:example:ethnic-category-2001"
ETHNIC_2001_TO_2021 = "map/cat2001-to-grp2021"
WITHHELD_CODE = "withheld"                     # replacement for special-category coded values
WITHHELD_SYSTEM = "urn:linkedcare:withheld"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def key_ring(spark: SparkSession, current: str = COHORT_KEY_VERSION) -> pseudonyms.Pseudonymiser:
    return pseudonyms.Pseudonymiser(spark, DEV_KEYS, current, spread_small=True)


# ---------------------------------------------------------------- feeds and quality

def read_feed_csv(spark, tables_dir):
    """GP lines with null tokens as nulls and a flag for lines that lost trailing cells."""
    gp = _t(spark, tables_dir, "gp_feed")
    out = with_null_tokens(gp.withColumn("complete", complete_flag(GP_FEED)), GP_FEED)
    return out.select("row_id", "feed_file", "line_no", "nhs_number", "given_name", "date_of_birth",
                      "weight_kg", "user_type", "complete")


def validate_records(spark, tables_dir):
    """Rejects of GP lines: the first failing rule, by header name."""
    _, rejects = quality.validate_records(_t(spark, tables_dir, "gp_feed"), GP_FEED)
    return rejects


def error_breakdown(spark, tables_dir):
    """Rejected GP lines per error message."""
    return quality.error_breakdown(validate_records(spark, tables_dir))


def validation_summary(spark, tables_dir):
    """Per-file and total validation counts of hospital lines."""
    return quality.validation_summary(_t(spark, tables_dir, "sft_feed"), SFT_FEED)


def repeated_lines(spark, tables_dir):
    """Per GP file, lines that repeat an earlier line exactly."""
    return quality.repeated_lines(_t(spark, tables_dir, "gp_feed"), GP_FEED)


def late_files(spark, tables_dir):
    """GP files that arrived more than 30 days after their latest consultation."""
    return quality.late_files(_t(spark, tables_dir, "gp_feed"), AS_OF)


def approx_distinct_identifiers(spark, tables_dir):
    """Approximate distinct valid identifiers per practice."""
    return quality.approx_distinct_identifiers(_t(spark, tables_dir, "gp_feed"))


def derive_before_masking(spark, tables_dir):
    """Age of each GP line's patient, from the plaintext birth date."""
    return quality.derive_before_masking(_t(spark, tables_dir, "gp_feed"), AS_OF)


def clean_demographics(spark, tables_dir):
    """Hospital lines' demographic fields standardised for matching."""
    from linkedcare.functions.demographics import clean_birth_date, clean_name, clean_postcode, clean_sex
    from linkedcare.functions.identifiers import clean_identifier

    s = with_null_tokens(_t(spark, tables_dir, "sft_feed"), SFT_FEED)
    return s.select("row_id", clean_identifier(F.col("nhs_number")).alias("nhs_number"),
                    clean_birth_date(F.col("date_of_birth"), AS_OF).alias("date_of_birth"),
                    clean_postcode(F.col("postcode")).alias("postcode"),
                    clean_name(F.col("first_name")).alias("first_name"),
                    clean_name(F.col("last_name")).alias("last_name"),
                    clean_sex(F.col("sex")).alias("sex"))


# ---------------------------------------------------------------- canonical

def canonicalise_gp_feed(spark, tables_dir):
    """One canonical row per (GP file, identifier): first valid line."""
    return canonical.canonicalise(_t(spark, tables_dir, "gp_feed"), GP_FEED)


def canonicalise_sft_feed(spark, tables_dir):
    """One canonical row per (hospital file, identifier): first valid line."""
    return canonical.canonicalise(_t(spark, tables_dir, "sft_feed"), SFT_FEED)


def find_conflicts(spark, tables_dir):
    """Later valid GP lines that differ from the kept line of their identifier."""
    return canonical.find_conflicts(_t(spark, tables_dir, "gp_feed"), GP_FEED)


def latest_measurements(spark, tables_dir):
    """Latest valid height and weight per identifier across GP files."""
    return canonical.latest_measurements(_t(spark, tables_dir, "gp_feed"), GP_FEED)


def cross_feed_conflicts(spark, tables_dir):
    """Identifiers whose cleaned demographics differ between the GP and hospital feeds."""
    return canonical.cross_feed_conflicts(_t(spark, tables_dir, "gp_feed"), GP_FEED,
                                          _t(spark, tables_dir, "sft_feed"), SFT_FEED, AS_OF)


def resolve_patients(spark, tables_dir):
    """One patient per identifier from both feeds, with the number of records that contradict it."""
    gp = canonical.identity_records(_t(spark, tables_dir, "gp_feed"), GP_FEED, AS_OF)
    sft = canonical.identity_records(_t(spark, tables_dir, "sft_feed"), SFT_FEED, AS_OF)
    return canonical.resolve_patients(gp.unionByName(sft))


def gp_feed_to_canonical(spark, tables_dir):
    """GP lines of cohort members through every layer in one run, to canonical patients."""
    members = cohort.cohort_identifiers(_t(spark, tables_dir, "list_files"))
    log = CommitLog(spark, fresh_folder(spark, "gp-run"))
    return feed_runs.canonical_from_gp_lines(_t(spark, tables_dir, "gp_feed"), members, key_ring(spark), log, "run")


# ---------------------------------------------------------------- cohorts

def read_identifier_lists(spark, tables_dir):
    """Entries of every uploaded list file with their line numbers."""
    return cohort.read_identifier_lists(_t(spark, tables_dir, "list_files"))


def verify_checksums(spark, tables_dir):
    """Every list file against its SHA-256 sidecar."""
    return cohort.verify_checksums(_t(spark, tables_dir, "list_files"))


def cohort_summary(spark, tables_dir):
    """Per list file counts describing each cohort run."""
    return cohort.cohort_summary(_t(spark, tables_dir, "list_files"))


def pseudonymise_members(keys: pseudonyms.Pseudonymiser, ids: DataFrame) -> DataFrame:
    """Cohort members with their identifiers replaced by pseudonyms."""
    out = keys.pseudonymise(ids, {"member": "nhs_number"}, version=COHORT_KEY_VERSION,
                          sources={"member": F.col("identifier")})
    return out.select("batch_folder", "member")


def build_cohort_intersection(spark, tables_dir):
    """Pseudonymised cohort per verified run: hospital identifiers also on a GP list."""
    return pseudonymise_members(key_ring(spark), cohort.intersection_identifiers(_t(spark, tables_dir, "list_files")))


def build_cohort_quota(spark, tables_dir):
    """Pseudonymised cohort per verified run: each GP list's first identifiers under a total cap."""
    return pseudonymise_members(key_ring(spark), cohort.quota_identifiers(_t(spark, tables_dir, "list_files")))


def flag_cohort_members(spark, tables_dir):
    """Cohort membership of every GP line."""
    ids = cohort.cohort_identifiers(_t(spark, tables_dir, "list_files"))
    return cohort.flag_cohort_members(_t(spark, tables_dir, "gp_feed"), ids)


def conform_gp_feed(spark, tables_dir):
    """GP lines of cohort members, unchanged."""
    ids = cohort.cohort_identifiers(_t(spark, tables_dir, "list_files"))
    kept = cohort.filter_to_cohort(_t(spark, tables_dir, "gp_feed"), ids)
    return kept.select("row_id", "feed_file", "line_no", "nhs_number", "given_name", "family_name",
                       "date_of_birth", "postcode", "sex", "consultation_id")


def conform_sft_feed(spark, tables_dir):
    """Hospital lines of cohort members, unchanged."""
    ids = cohort.cohort_identifiers(_t(spark, tables_dir, "list_files"))
    kept = cohort.filter_to_cohort(_t(spark, tables_dir, "sft_feed"), ids)
    return kept.select("row_id", "feed_file", "line_no", "pas_number", "nhs_number", "first_name", "last_name")


def stage_counts(spark, tables_dir):
    """Lines processed, kept and distinct members per GP file in cohort filtering."""
    gp = _t(spark, tables_dir, "gp_feed")
    ids = cohort.cohort_identifiers(_t(spark, tables_dir, "list_files"))
    return cohort.stage_counts(gp, cohort.filter_to_cohort(gp, ids))


# ---------------------------------------------------------------- pseudonyms

def pseudonymise_feed(spark, tables_dir):
    """Valid hospital lines with six identifying fields pseudonymised."""
    out, _ = pseudonyms.pseudonymise_feed(key_ring(spark), _t(spark, tables_dir, "sft_feed"), SFT_FEED)
    return out.select("row_id", "feed_file", "line_no", *SFT_FEED.cells)


def pseudonymise_index_identifiers(spark, tables_dir):
    """Index identifiers pseudonymised; absent values stay null."""
    idx = _t(spark, tables_dir, "patient_index").select("patient_id", "nhs_number")
    out = pseudonyms.pseudonymise_nullable(key_ring(spark), idx, "nhs_number", "nhs_number", "nhs_pseudonym")
    return out.select("patient_id", "nhs_pseudonym")


def hmac_master_id(spark, tables_dir):
    """Keyed-hash master id per hospital line."""
    s = _t(spark, tables_dir, "sft_feed").select("row_id", "nhs_number")
    return pseudonyms.hmac_master_id(spark, s, MASTER_KEY).select("row_id", "master_id")


def add_master_id(spark, tables_dir):
    """Salted-hash master id per hospital line."""
    s = _t(spark, tables_dir, "sft_feed").select("row_id", "nhs_number")
    return pseudonyms.salted_master_id(s, MASTER_SALT).select("row_id", "master_id")


def recipient_ids(spark, tables_dir):
    """Per-recipient ids derived from hospital master ids."""
    return pseudonyms.recipient_ids(spark, hmac_master_id(spark, tables_dir), RECIPIENT_SECRET, RECIPIENT_SYSTEMS)


def link_datasets(spark, tables_dir):
    """GP and hospital line counts per shared master id."""
    return pseudonyms.link_datasets(spark, _t(spark, tables_dir, "gp_feed"), _t(spark, tables_dir, "sft_feed"),
                                    MASTER_KEY)


def audit_pseudonyms(spark, tables_dir):
    """Determinism, collisions and cross-key joinability of hospital identifier pseudonyms."""
    ps = key_ring(spark, current="v2")
    return pseudonyms.audit_pseudonyms(spark, ps, _t(spark, tables_dir, "sft_feed"), _t(spark, tables_dir, "gp_feed"),
                                       "v1", "v2", MASTER_KEY)


# ---------------------------------------------------------------- identity

def match_exact(spark, tables_dir):
    """Verified index patients exactly matching each request."""
    return identity.match_exact(_t(spark, tables_dir, "match_requests"), _t(spark, tables_dir, "patient_index"), AS_OF)


def match_patients(spark, tables_dir):
    """Resolved requests; unmatched searchable ones get new unverified ids."""
    res, _ = identity.match_patients(_t(spark, tables_dir, "match_requests"), _t(spark, tables_dir, "patient_index"),
                                     AS_OF)
    return res.select("request_id", "outcome", "matched", "patient_ids")


def match_summary(spark, tables_dir):
    """Requests by number of patient ids returned."""
    return identity.match_summary(match_patients(spark, tables_dir))


# Probability at or above which a scored pair counts as a link.
LINK_THRESHOLD = 0.9


def match_probabilistic(spark, tables_dir):
    """Every blocked request/verified-patient pair with its comparison levels, weight and link flag."""
    return linkage.match_probabilistic(_t(spark, tables_dir, "match_requests"), _t(spark, tables_dir, "patient_index"),
                                       AS_OF, LINK_THRESHOLD)


def find_untraced(spark, tables_dir):
    """Unverified index patients with no trace submission."""
    out = identity.find_untraced(_t(spark, tables_dir, "patient_index"), _t(spark, tables_dir, "trace_status"))
    return out.select("patient_id", "nhs_number", "date_of_birth", "postcode")


def prepare_trace_batch(spark, tables_dir):
    """Trace request rows for unverified, untraced patients."""
    req, _ = identity.prepare_trace_batch(_t(spark, tables_dir, "patient_index"),
                                          _t(spark, tables_dir, "trace_status"), dt.datetime.combine(AS_OF, dt.time()))
    return req.select(*identity.TRACE_FILLED)


def trace_backlog(spark, tables_dir):
    """Monthly unverified patients by trace state."""
    return identity.trace_backlog(_t(spark, tables_dir, "patient_index"), _t(spark, tables_dir, "trace_status"))


def apply_trace_results(spark, tables_dir):
    """Actions for unverified patients whose trace came back: promote, merge (with the id remap) or reject."""
    index = _t(spark, tables_dir, "patient_index")
    answers = identity.trace_answers(index, _t(spark, tables_dir, "trace_status"), _t(spark, tables_dir, "trace_responses"))
    actions, _ = identity.apply_trace_results(index, answers)
    return actions


# ---------------------------------------------------------------- terminology

def code_ancestors(spark, tables_dir):
    """Closure of the code hierarchies."""
    return terminology.code_ancestors(spark, _t(spark, tables_dir, "code_concepts"))


def translate_codes(spark, tables_dir):
    """Every mapping of each 2001 ethnicity category to the 2021 groups."""
    return terminology.translate_codes(_t(spark, tables_dir, "code_concepts"), _t(spark, tables_dir, "concept_maps"),
                                       ETHNIC_2001, ETHNIC_2001_TO_2021)


def _parsed_documents(spark, tables_dir):
    from linkedcare.sources.documents import parse_documents

    return parse_documents(_t(spark, tables_dir, "patient_documents"))


def translate_to_system(spark, tables_dir):
    """SNOMED translation of each observed (system, code) pair: the last listed mapping."""
    from linkedcare.functions.cells import is_present
    from linkedcare.sources.documents import observations

    obs = observations(_parsed_documents(spark, tables_dir).where("parseable"))
    pairs = (obs.where(is_present(F.col("type")) & is_present(F.col("type_code_system")))
             .select(F.col("type_code_system").alias("code_system"), F.col("type").alias("code")).distinct())
    out = terminology.translate_to_system(pairs, _t(spark, tables_dir, "concept_maps"), clinical.LOINC_TO_SNOMED,
                                          terminology.SNOMED)
    return out.select("code_system", "code", F.col("target_code").alias("snomed_code"))


def attach_standard_unit(spark, tables_dir):
    """Standard unit of each observed SNOMED code."""
    from linkedcare.sources.documents import observations

    obs = observations(_parsed_documents(spark, tables_dir).where("parseable"))
    codes = obs.where(F.col("type_code_system") == terminology.SNOMED).select(F.col("type").alias("code")).distinct()
    return clinical.attach_standard_unit(codes.where(F.col("code").isNotNull()), _t(spark, tables_dir, "observation_ranges"))


def validate_codes(spark, tables_dir):
    """Observation and coded-field codes checked against the known code systems."""
    from linkedcare.sources.documents import document_fields, observations

    parsed = _parsed_documents(spark, tables_dir).where("parseable")
    obs = observations(parsed).select("doc_id", F.lit("observation").alias("field"),
                                      F.col("type_code_system").alias("code_system"), F.col("type").alias("code"))
    f = document_fields(parsed)
    sex = f.select("doc_id", F.lit("sex").alias("field"), F.col("sex_code_system").alias("code_system"),
                   F.col("sex_code").alias("code"))
    eth = f.select("doc_id", F.lit("ethnicity").alias("field"), F.col("ethnicity_code_system").alias("code_system"),
                   F.col("ethnicity_code").alias("code"))
    return terminology.validate_codes(obs.unionByName(sex).unionByName(eth), _t(spark, tables_dir, "code_concepts"))


def rollup_hierarchy(spark, tables_dir):
    """Documents' ethnicity codes counted at every ancestor in the code hierarchy."""
    from linkedcare.sources.documents import document_fields

    docs = document_fields(_parsed_documents(spark, tables_dir).where("valid"))
    coded = docs.where(F.col("ethnicity_code").isNotNull()).select(
        F.col("ethnicity_code_system").alias("code_system"), F.col("ethnicity_code").alias("code"))
    return terminology.rollup_hierarchy(coded, code_ancestors(spark, tables_dir))


def load_code_systems(spark, tables_dir):
    """Concepts of the uploaded code systems with their parents."""
    return terminology_files.load_code_systems(_t(spark, tables_dir, "terminology_resources"))


def load_concept_maps(spark, tables_dir):
    """Code translations of the uploaded concept maps."""
    return terminology_files.load_concept_maps(_t(spark, tables_dir, "terminology_resources"))


def load_value_sets(spark, tables_dir):
    """Members of the uploaded value sets, by the uploaded code systems."""
    rules = terminology_files.load_value_set_rules(_t(spark, tables_dir, "terminology_resources"))
    return terminology.expand_value_sets(rules, terminology.code_ancestors(spark, load_code_systems(spark, tables_dir)))


def load_observation_definitions(spark, tables_dir):
    """Standard units and ordered ranges of the uploaded observation definitions."""
    return terminology_files.load_observation_definitions(_t(spark, tables_dir, "terminology_resources"))


def replace_special_category(spark, tables_dir):
    """Valid documents' coded fields with ethnicity (special-category data) withheld before they leave the layer."""
    from linkedcare.sources.documents import document_fields

    docs = document_fields(_parsed_documents(spark, tables_dir).where("valid"))
    out = terminology.replace_special_category(docs, "ethnicity_code_system", "ethnicity_code", WITHHELD_CODE, WITHHELD_SYSTEM)
    return out.select("doc_id", "patient_id", "sex_code", "sex_code_system", "ethnicity_code",
                      "ethnicity_code_system", "replaced")


# ---------------------------------------------------------------- clinical

def _refined(spark, tables_dir):
    return clinical.refine_patients(_t(spark, tables_dir, "patient_documents"), _t(spark, tables_dir, "concept_maps"),
                                    _t(spark, tables_dir, "observation_ranges"))


def standardise_observations(spark, tables_dir):
    """Observations of valid documents with SNOMED codes and standard-unit values."""
    parsed = _parsed_documents(spark, tables_dir).where("valid")
    out = clinical.standardise_observations(parsed, _t(spark, tables_dir, "concept_maps"),
                                            _t(spark, tables_dir, "observation_ranges"))
    return out.select("doc_id", "position", "snomed_code", "raw_value", "std_value", "reason")


def pivot_observations(spark, tables_dir):
    """Last height and weight of each valid document, with sex and ethnicity."""
    from linkedcare.sources.documents import document_fields

    parsed = _parsed_documents(spark, tables_dir).where("valid")
    std = clinical.standardise_observations(parsed, _t(spark, tables_dir, "concept_maps"),
                                            _t(spark, tables_dir, "observation_ranges"))
    out = clinical.pivot_observations(document_fields(parsed), std)
    return out.select("doc_id", "height_cm", "weight_kg", "sex_code", "ethnicity_code")


def refine_patients(spark, tables_dir):
    """One refined row per patient from the latest valid document."""
    return _refined(spark, tables_dir)


def derive_bmi(spark, tables_dir):
    """BMI and clinical category of refined patients."""
    return clinical.derive_bmi(_refined(spark, tables_dir), _t(spark, tables_dir, "observation_ranges"), AS_OF)


def documents_to_bmi(spark, tables_dir):
    """Raw documents through validation, refinement and BMI derivation."""
    return derive_bmi(spark, tables_dir)


def classify_adult_bmi(spark, tables_dir):
    """BMI category of adults by ethnicity population ranges."""
    return clinical.classify_adult_bmi(_refined(spark, tables_dir), _t(spark, tables_dir, "observation_ranges"), AS_OF)


def child_bmi_centile(spark, tables_dir):
    """BMI-for-age centile of children."""
    return clinical.child_bmi_centile(_refined(spark, tables_dir), AS_OF)


def classify_child_bmi(spark, tables_dir):
    """Clinical and surveillance BMI categories of children."""
    return clinical.classify_child_bmi(child_bmi_centile(spark, tables_dir), _t(spark, tables_dir, "observation_ranges"))


def count_by_bands(spark, tables_dir):
    """Patients by BMI category and by age band."""
    refined = _refined(spark, tables_dir)
    derived = clinical.derive_bmi(refined, _t(spark, tables_dir, "observation_ranges"), AS_OF)
    return clinical.count_by_bands(derived, refined, AS_OF)


def bmi_by_ethnicity(spark, tables_dir):
    """Adult BMI categories by ethnicity, with subtotals."""
    refined = _refined(spark, tables_dir)
    classified = clinical.classify_adult_bmi(refined, _t(spark, tables_dir, "observation_ranges"), AS_OF)
    return clinical.bmi_by_ethnicity(classified, refined)


# ---------------------------------------------------------------- intake

def parse_landing_paths(spark, tables_dir):
    """Decoded landing keys with dataset, file name and bronze key."""
    out = intake.parse_landing_paths(_t(spark, tables_dir, "landing_events"))
    return out.select("event_id", "decoded_key", "is_reference", "dataset_key", "file_name", "bronze_key")


def file_checksums(spark, tables_dir):
    """SHA-256 and sidecar line of every arrival."""
    return intake.file_checksums(_t(spark, tables_dir, "landing_events"))


def classify_arrivals(spark, tables_dir):
    """Reference arrivals the initial ledger already holds as done."""
    return intake.classify_arrivals(_t(spark, tables_dir, "landing_events"), _t(spark, tables_dir, "ingest_ledger"))


def upsert_ledger(spark, tables_dir):
    """The ledger merged with the latest record per key from the arrivals."""
    records = intake.ingest_records(_t(spark, tables_dir, "landing_events"))
    out = intake.upsert_ledger(_t(spark, tables_dir, "ingest_ledger"), records)
    return out.select("dataset_key", "file_name", "checksum", "status", "ingested_at", "rows_bronze")


def ingest_reference_files(spark, tables_dir):
    """Arrived files promoted to bronze, once per content, with the outcome of each arrival: skipped, rejected, duplicate or promoted."""
    out = intake.promote_files(_t(spark, tables_dir, "landing_events"), _t(spark, tables_dir, "ingest_ledger"),
                               fresh_folder(spark, "reference-files"))
    return out.select("event_id", "outcome", "dataset_key", "file_name", "bronze_key", "checksum")


DIRECTORY_COLUMNS = ["pcd", "grid_east", "grid_north", "area_code", "rank", "ended", "place"]


def read_zip_member(spark, tables_dir):
    """Records of the archived postcode directories, and one row with the problem for each that can't be read."""
    return archives.read_archived_records(_t(spark, tables_dir, "reference_archives"), DIRECTORY_COLUMNS)


def attach_deprivation(spark, tables_dir):
    """Small area and deprivation decile of each verified patient's postcode."""
    received = _t(spark, tables_dir, "reference_archives").select("archive_id", "received_at")
    records = read_zip_member(spark, tables_dir).where("problem is null").join(received, "archive_id")
    return deprivation.attach_deprivation(_t(spark, tables_dir, "patient_index").where("verified"), records)


def land_files(spark, tables_dir):
    """Arrived reference files stored anew, as if downloaded now: source and name from the key, dated by arrival."""
    ev = intake.parse_landing_paths(_t(spark, tables_dir, "landing_events")).where("is_reference")
    files = ev.select("event_id", F.get(F.split("decoded_key", "/"), 2).alias("source"), "file_name",
                      F.col("event_time").alias("ingested_at"), "content")
    landed = intake.land_files(files, fresh_folder(spark, "landing"))
    return landed.select("event_id", "source", "file_name", "landing_key", "accepted", "reason")
