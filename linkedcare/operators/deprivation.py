"""Small area and deprivation of patients, by postcode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranked small areas of England; rank 1 is the most deprived.
RANKED_AREAS = 32_844


def postcode_key(postcode: Column) -> Column:
    """A postcode without spaces, in upper case, as directories pad them differently."""
    return F.upper(F.replace(postcode, F.lit(" "), F.lit("")))


def latest_areas(records: DataFrame) -> DataFrame:
    """(key, area_code, rank, decile) of each postcode in its latest directory record.

    ``records`` has pcd, area_code, rank, received_at, archive_id and record_no. A record counts as a whole: what
    it leaves open isn't filled from an older one. A rank outside 1 to 32844 is null, as is its decile, the tenth
    of areas it lies in (1 is the most deprived).
    """
    latest = records.select(postcode_key(F.col("pcd")).alias("key"), "area_code", "rank", "received_at", "archive_id", "record_no").groupBy("key").agg(
        F.max_by(F.struct("area_code", "rank"), F.struct("received_at", "archive_id", "record_no")).alias("r"))
    rank = F.col("r.rank").try_cast("int")
    out = latest.select("key", "r.area_code", F.when(rank.between(1, RANKED_AREAS), rank).alias("rank"))
    return out.withColumn("decile", F.ceil(F.col("rank") * 10 / RANKED_AREAS).cast("int"))


def attach_deprivation(patients: DataFrame, records: DataFrame) -> DataFrame:
    """``patient_id``, ``area_code``, ``rank`` and ``decile`` of every patient; null where the postcode isn't listed."""
    keyed = patients.select("patient_id", postcode_key(F.col("postcode")).alias("key"))
    return keyed.join(latest_areas(records), "key", "left").select("patient_id", "area_code", "rank", "decile")
