"""Terminology resources (FHIR JSON, one resource per row) as flat tables.

``resources`` has ``resource_id`` and ``body``. Each loader takes the resources of its type and leaves the
others; ``unreadable_resources`` lists those that no loader can use. Text is never altered.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator
from itertools import islice

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Worker functions here need only pyarrow and the standard library; ship them by value so
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _list(v: Column, path: str) -> Column:
    """The array at ``path``; empty when absent or not an array."""
    return F.coalesce(F.try_variant_get(v, path, "array<variant>"), F.array().cast("array<variant>"))


def _of_type(resources: DataFrame, kind: str) -> DataFrame:
    parsed = resources.select("resource_id", "body", F.try_parse_json("body").alias("v"))
    return parsed.where(F.schema_of_variant("v").startswith("OBJECT") & (_text(F.col("v"), "$.resourceType") == kind))


def _text_of(value) -> str | None:
    """A JSON value as text; null for lists and objects."""
    if isinstance(value, str):
        return value if value.isascii() else value.encode("utf-8", "replace").decode()
    return None if value is None or isinstance(value, (list, dict)) else json.dumps(value)


def _entries(parent, name: str) -> list[dict]:
    """The objects listed under ``name``; none where ``parent`` has no such list."""
    listed = parent.get(name) if isinstance(parent, dict) else None
    return [e for e in listed if isinstance(e, dict)] if isinstance(listed, list) else []


def _parsed(body: str | None) -> dict | None:
    try:
        resource = json.loads(body or "")
    except (ValueError, RecursionError):
        return None
    return resource if isinstance(resource, dict) else None


def _flattened(resources: DataFrame, walk: Callable[[dict | None], Iterator[tuple]], fields: str) -> DataFrame:
    """``resource_id`` and the ``fields`` of every tuple that ``walk`` makes of a parsed body (None if it is no JSON object).

    Bodies are parsed in tasks, as Spark's own parser gives up on resources of some 100 MB. Rows leave in batches.
    """
    schema = StructType.fromDDL(f"resource_id long, {fields}")
    target = to_arrow_schema(schema)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for resource_id, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = walk(_parsed(body.as_py()))
                while part := list(islice(rows, 50_000)):
                    columns = [[resource_id] * len(part), *zip(*part)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target)], schema=target)

    return resources.select(F.col("resource_id").cast("long"), "body").mapInArrow(run, schema)


def _problems(resource: dict | None) -> Iterator[tuple]:
    if resource is None:
        yield ("not a JSON object",)
    elif resource.get("resourceType") == "ObservationDefinition" and _text_of(resource.get("id")) is None:
        yield ("observation definition without id",)
    else:
        for name in {"CodeSystem": ["concept"], "ConceptMap": ["group"]}.get(resource.get("resourceType"), []):
            listed = resource.get(name, [])
            if not isinstance(listed, list) or not all(isinstance(e, dict) for e in listed):
                yield (f"{name} is no list of objects",)


def unreadable_resources(resources: DataFrame) -> DataFrame:
    """(resource_id, reason) of bodies that are no JSON object, observation definitions without an id, and misplaced lists."""
    return _flattened(resources, _problems, "reason string")


def _concepts(resource: dict | None) -> Iterator[tuple]:
    if resource is None or resource.get("resourceType") != "CodeSystem":
        return
    system, ordinal = _text_of(resource.get("url")), 0
    left = [(c, None, 0) for c in reversed(_entries(resource, "concept"))]
    while left:
        concept, parent, depth = left.pop()
        code = _text_of(concept.get("code"))
        yield ordinal, system, code, _text_of(concept.get("display")), parent, depth
        ordinal += 1
        left += [(c, code, depth + 1) for c in reversed(_entries(concept, "concept"))]


def load_code_systems(resources: DataFrame) -> DataFrame:
    """One row per concept of each ``CodeSystem``, parents before their children, with parent and depth (at any depth)."""
    return _flattened(resources, _concepts, "ordinal long, code_system string, code string, display string, parent_code string, depth int")


def _translations(resource: dict | None) -> Iterator[tuple]:
    if resource is None or resource.get("resourceType") != "ConceptMap":
        return
    found = ((g, e, t) for g in _entries(resource, "group") for e in _entries(g, "element") for t in _entries(e, "target"))
    for ordinal, (group, element, target) in enumerate(found):
        yield (ordinal, _text_of(resource.get("url")), *map(_text_of, (
            group.get("source"), element.get("code"), group.get("target"), target.get("code"), target.get("equivalence"))))


def load_concept_maps(resources: DataFrame) -> DataFrame:
    """One row per target of each ``ConceptMap``, numbered through the whole map in listed order."""
    return _flattened(resources, _translations, "ordinal long, map_id string, source_system string, source_code string, "
                                                "target_system string, target_code string, equivalence string")


def _rules(resource: dict | None) -> Iterator[tuple]:
    if resource is None or resource.get("resourceType") != "ValueSet":
        return
    for number, rule in enumerate(_entries(resource.get("compose"), "include")):
        concepts, filters = _entries(rule, "concept"), _entries(rule, "filter")
        found = [("code", c.get("code")) for c in concepts]
        found += [("is-a", f.get("value")) for f in filters if f.get("property") == "concept" and f.get("op") == "is-a"]
        for kind, code in found if concepts or filters else [("system", None)]:
            yield _text_of(resource.get("url")), number, kind, _text_of(rule.get("system")), _text_of(code)


def load_value_set_rules(resources: DataFrame) -> DataFrame:
    """Rules of each ``ValueSet``: one row per listed code (``code``), subtree (``is-a``) or whole system (``system``).

    A filter of another kind than a subtree of concepts names no members.
    """
    return _flattened(resources, _rules, "value_set string, rule int, kind string, code_system string, code string")


def unknown_codes(rules: DataFrame, concepts: DataFrame) -> DataFrame:
    """Rules that list a code, or the root of a subtree, which their code system doesn't have."""
    known = concepts.select("code_system", "code").distinct()
    return rules.where("kind <> 'system'").join(known, ["code_system", "code"], "left_anti").select(rules.columns)


def load_observation_definitions(resources: DataFrame) -> DataFrame:
    """Standard unit and ordered ranges per distinct coding of each ``ObservationDefinition`` that has an id.

    A definition without ranges has one row per coding. ``applies_codes`` is null for a range that holds for everyone.
    """
    v, interval = F.col("v"), F.col("interval")
    codings = F.array_distinct(F.transform(_list(v, "$.code.coding"), lambda c: F.struct(
        _text(c, "$.system").alias("code_system"), _text(c, "$.code").alias("code"))))
    applies = F.when(F.try_variant_get(interval, "$.appliesTo", "array<variant>").isNotNull(), F.flatten(F.transform(
        _list(interval, "$.appliesTo"), lambda a: F.transform(_list(a, "$.coding"), lambda c: _text(c, "$.code")))))
    rows = (_of_type(resources, "ObservationDefinition").where(_text(v, "$.id").isNotNull())
            .select("resource_id", "v", F.explode(codings).alias("coding"))
            .select("resource_id", "v", "coding", F.posexplode_outer(_list(v, "$.qualifiedInterval")).alias("position", "interval")))
    return rows.select(
        "resource_id", "coding.code_system", "coding.code", F.coalesce("position", F.lit(0)).alias("ordinal"),
        _text(v, "$.id").alias("definition_id"), _text(v, "$.quantitativeDetails.unit.coding[0].code").alias("unit"),
        F.try_variant_get(interval, "$.range.low.value", "double").alias("low"),
        F.try_variant_get(interval, "$.range.high.value", "double").alias("high"),
        _text(interval, "$.context.coding[0].system").alias("category_system"),
        _text(interval, "$.context.coding[0].code").alias("category_code"), applies.alias("applies_codes"))
