"""Code systems, concept maps and value sets as tables.

Hierarchies are closed with joins that double the distance, value
sets expand by joining their rules to that closure, and translations are
joins to the concept-map table. Terminology tables are small and fixed in
size, so they are natural broadcast sides; Spark's size check decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.session import checkpoint_root

SNOMED = "http://snomed.info/sct"
LOINC = "http://loinc.org"


def concepts(code_concepts: DataFrame) -> DataFrame:
    """Distinct concepts (copies of a (system, code) row collapse)."""
    return code_concepts.select("code_system", "code", "parent_code").dropDuplicates(["code_system", "code"])


def code_ancestors(spark: SparkSession, code_concepts: DataFrame) -> DataFrame:
    """Every (system, code, ancestor, distance), the code itself at distance 0.

    A parent that names no concept is still listed, and ends its chain. A code listed under several
    parents has the ancestors of each. Each round doubles the distance
    covered, until no ancestor is new, so chains may have any length; in a cycle each ancestor has its
    smallest distance.
    """
    checkpoint_root(spark)
    key = ["code_system", "code", "ancestor"]
    base = code_concepts.select("code_system", "code", "parent_code").distinct()
    found = base.select("code_system", "code", F.col("code").alias("ancestor"), F.lit(0).alias("distance")).distinct().checkpoint()
    jump = base.where("parent_code is not null").select("code_system", "code", F.col("parent_code").alias("ancestor")).checkpoint()
    step, before, now = 1, 0, found.count()
    while now > before:
        onward = jump.select("code_system", F.col("code").alias("ancestor"), F.col("ancestor").alias("next"))
        further = found.join(onward, ["code_system", "ancestor"]).select(
            "code_system", "code", F.col("next").alias("ancestor"), (F.col("distance") + step).alias("distance"))
        found = found.unionByName(further).groupBy(*key).agg(F.min("distance").alias("distance")).checkpoint()
        jump = jump.join(onward, ["code_system", "ancestor"]).select("code_system", "code", F.col("next").alias("ancestor")).distinct().checkpoint()
        step, before, now = step * 2, now, found.count()
    return found


def expand_value_sets(rules: DataFrame, closure: DataFrame) -> DataFrame:
    """Members of value sets from rule rows ``(value_set, kind, code_system, code)``.

    ``kind`` is ``system`` (every concept of the system), ``code`` (the listed
    code, when it exists) or ``is-a`` (the code and all its descendants).
    """
    known = closure.where(F.col("distance") == 0).select("code_system", "code")
    whole = rules.where(F.col("kind") == "system").select("value_set", "code_system").join(known, "code_system")
    listed = (rules.where(F.col("kind") == "code").select("value_set", "code_system", "code")
              .join(known, ["code_system", "code"], "left_semi"))
    isa = (rules.where(F.col("kind") == "is-a").select("value_set", "code_system", F.col("code").alias("ancestor"))
           .join(closure, ["code_system", "ancestor"]).select("value_set", "code_system", "code"))
    cols = ["value_set", "code_system", "code"]
    return whole.select(cols).unionByName(listed.select(cols)).unionByName(isa.select(cols)).distinct()


def map_rows(concept_maps: DataFrame, map_id: str) -> DataFrame:
    """Distinct rows of one concept map (copies of a (map, ordinal) row collapse)."""
    return concept_maps.where(F.col("map_id") == map_id).dropDuplicates(["map_id", "ordinal"])


def translate_codes(code_concepts: DataFrame, concept_maps: DataFrame, source_system: str, map_id: str) -> DataFrame:
    """Every mapping of each concept of ``source_system``; an unmapped code gives one row of nulls."""
    codes = concepts(code_concepts).where(F.col("code_system") == source_system).select(
        F.col("code").alias("source_code"))
    maps = map_rows(concept_maps, map_id).select("source_code", "target_code", "equivalence", "ordinal")
    return codes.join(maps, "source_code", "left").select("source_code", "target_code", "equivalence", "ordinal")


def last_mapping(concept_maps: DataFrame, map_id: str, target_system: str) -> DataFrame:
    """One translation per (source system, code): the highest-ordinal entry; null unless it targets ``target_system``."""
    rows = map_rows(concept_maps, map_id)
    last = rows.groupBy("source_system", "source_code").agg(
        F.max_by(F.struct("target_system", "target_code"), "ordinal").alias("t"))
    return last.select(F.col("source_system").alias("code_system"), F.col("source_code").alias("code"),
                       F.when(F.col("t.target_system") == target_system, F.col("t.target_code")).alias("target_code"))


def translate_to_system(pairs: DataFrame, concept_maps: DataFrame, map_id: str, target_system: str) -> DataFrame:
    """For distinct (code_system, code) pairs: the last mapping's target code in ``target_system``, else null."""
    m = last_mapping(concept_maps, map_id, target_system)
    return pairs.join(m, ["code_system", "code"], "left").select("code_system", "code", "target_code")


def validate_codes(coded: DataFrame, code_concepts: DataFrame) -> DataFrame:
    """Per distinct (field, system, code) with the number of documents: is the code known?

    ``coded`` has ``doc_id, field, code_system, code``.
    """
    known = concepts(code_concepts).select("code_system", "code", F.lit(True).alias("_k"))
    per = (coded.where(F.col("code").isNotNull())
           .groupBy("field", "code_system", "code").agg(F.count_distinct("doc_id").alias("rows")))
    return per.join(known, ["code_system", "code"], "left").select(
        "field", "code_system", "code", F.coalesce("_k", F.lit(False)).alias("known"), "rows")


def rollup_hierarchy(coded: DataFrame, closure: DataFrame) -> DataFrame:
    """Records counted at every ancestor of their code (their own code included).

    ``coded`` has ``code_system, code``; codes outside the hierarchy count only
    at themselves. Counts are aggregated per code before the closure join, so a
    hot code costs one row.
    """
    per_code = coded.groupBy("code_system", "code").agg(F.count(F.lit(1)).alias("n"))
    joined = per_code.join(closure, ["code_system", "code"], "left")
    anc = F.coalesce(F.col("ancestor"), F.col("code"))
    return (joined.groupBy("code_system", anc.alias("ancestor"))
            .agg(F.sum("n").cast("bigint").alias("records"),
                 F.sum(F.when(F.coalesce(F.col("distance"), F.lit(0)) == 0, F.col("n")).otherwise(0))
                 .cast("bigint").alias("own_records")))


def replace_special_category(df: DataFrame, system_col: str, code_col: str, replacement_code: str,
                             replacement_system: str) -> DataFrame:
    """Withhold a coded field of a special category before data leave the layer.

    Every code in the field is replaced, also one that no value set lists or
    that names no system, since either would tell as much. ``replaced`` says
    whether the field held anything.
    """
    held = F.col(code_col).isNotNull() | F.col(system_col).isNotNull()
    return df.withColumn("replaced", held).withColumns({
        code_col: F.when(F.col("replaced"), F.lit(replacement_code)),
        system_col: F.when(F.col("replaced"), F.lit(replacement_system))})
