"""Patient JSON documents: parse, check against the inbound schema, flatten.

Bodies are parsed to VARIANT so JSON types are kept: a patient id written as
text, or a value written as a string, is detected instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.streaming.files import read_small_files


def _type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_integer(v: Column, path: str) -> Column:
    t = _type(v, path)
    integral_double = (t.isin("DOUBLE", "FLOAT")
                       & (F.try_variant_get(v, path, "double") == F.floor(F.try_variant_get(v, path, "double"))))
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$") | integral_double


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _observation_ok(o: Column) -> Column:
    fields_ok = F.lit(True)
    for name in ("type", "type_code_system", "unit", "observation_time"):
        fields_ok = fields_ok & (_type(o, f"$.{name}") == "STRING")
    return F.schema_of_variant(o).startswith("OBJECT") & fields_ok & _is_number(_type(o, "$.value"))


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add ``v`` (parsed body or null), ``parseable`` and ``valid``.

    Valid: a JSON object with an integer ``patient_id``, a string ``dob``, and,
    when present, an ``observations`` array whose every item has string
    ``type``, ``type_code_system``, ``unit``, ``observation_time`` and a numeric
    ``value``. Extra properties are allowed. One bad observation invalidates the
    whole document.
    """
    # Exploding a list of one keeps Spark from moving filters below the parser, where each term would parse again.
    out = docs.select("*", F.explode(F.array(F.try_parse_json("body"))).alias("v"))
    v = F.col("v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    obs_type = _type(v, "$.observations")
    obs = F.try_variant_get(v, "$.observations", "array<variant>")
    obs_ok = obs_type.isNull() | (obs_type.startswith("ARRAY") & F.forall(obs, _observation_ok))
    valid = is_object & _is_integer(v, "$.patient_id") & (_type(v, "$.dob") == "STRING") & obs_ok
    return out.withColumns({"parseable": v.isNotNull(), "valid": F.coalesce(valid, F.lit(False))})


def document_fields(parsed: DataFrame) -> DataFrame:
    """Flat patient fields of parsed documents."""
    v = F.col("v")
    return parsed.withColumns({
        "patient_id": F.try_variant_get(v, "$.patient_id", "bigint"),
        "dob_text": F.try_variant_get(v, "$.dob", "string"),
        "ethnicity_code": F.try_variant_get(v, "$.ethnicity.code", "string"),
        "ethnicity_code_system": F.try_variant_get(v, "$.ethnicity.system", "string"),
        "sex_code": F.try_variant_get(v, "$.sex.code", "string"),
        "sex_code_system": F.try_variant_get(v, "$.sex.system", "string"),
    })


def observations(parsed: DataFrame) -> DataFrame:
    """One row per observation with its position (from 0) in the document's array."""
    obs = F.try_variant_get(F.col("v"), "$.observations", "array<variant>")
    rows = parsed.select("doc_id", F.posexplode(obs).alias("position", "o"))
    o = F.col("o")
    return rows.select(
        "doc_id", F.col("position").cast("int").alias("position"),
        F.try_variant_get(o, "$.type", "string").alias("type"),
        F.try_variant_get(o, "$.type_code_system", "string").alias("type_code_system"),
        F.try_variant_get(o, "$.value", "double").alias("value"),
        F.try_variant_get(o, "$.unit", "string").alias("unit"),
        F.try_variant_get(o, "$.observation_time", "string").alias("observation_time"))


def read_patient_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, body) of the JSON files in ``path`` and its folders, one patient document a file.

    There may be millions of them, so tasks list the folders and read the files.
    """
    return read_small_files(spark, path).select(F.col("name").alias("file_name"), F.col("content").cast("string").alias("body"))


def split_by_schema(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents that fit the inbound schema, with ``patient_id``, ``dob`` and typed ``observations``; and the others, with ``reason``.

    Observations keep their order; a document without any has an empty array. Further properties are left out.
    """
    parsed = parse_documents(docs)
    v, others = F.col("v"), [c for c in docs.columns if c != "body"]
    observed = F.transform(F.try_variant_get(v, "$.observations", "array<variant>"), lambda o: F.struct(
        *[F.try_variant_get(o, f"$.{name}", kind).alias(name) for name, kind in (
            ("type", "string"), ("type_code_system", "string"), ("value", "double"), ("unit", "string"), ("observation_time", "string"))]))
    observed_type = "array<struct<type:string,type_code_system:string,value:double,unit:string,observation_time:string>>"
    fitting = parsed.where("valid").select(
        *others, F.try_variant_get(v, "$.patient_id", "bigint").alias("patient_id"), F.try_variant_get(v, "$.dob", "string").alias("dob"),
        F.coalesce(observed, F.array().cast(observed_type)).alias("observations"))
    reason = (F.when(~F.col("parseable"), "not JSON")
              .when(~F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)), "not an object")
              .when(~F.coalesce(_is_integer(v, "$.patient_id"), F.lit(False)), "patient_id is not an integer")
              .when(~F.coalesce(_type(v, "$.dob") == "STRING", F.lit(False)), "dob is not a string")
              .otherwise("observations do not fit"))
    return fitting, parsed.where("not valid").select(*docs.columns, reason.alias("reason"))
