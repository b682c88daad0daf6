"""First ``n`` rows per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n_per_group(df: DataFrame, group: list[str], order: list[str], n: Column, max_n: int,
                      salt_col: str, salts: int = 64) -> DataFrame:
    """Rows ranked ``<= n`` within each group by ``order`` (ties broken by the order columns).

    Two phases: rank within (group, salt) and keep at most ``max_n`` per salt,
    which bounds what survives of a hot group to ``max_n * salts`` rows; then
    rank those within the group. The result is exact because a row in the
    group's first ``n`` is also in its salt bucket's first ``n``.
    ``salt_col`` must be a deterministic column spread evenly over the group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= max_n)
    w2 = Window.partitionBy(*group).orderBy(*order)
    ranked = pre.withColumn("rank", F.row_number().over(w2))
    return ranked.where(F.col("rank") <= n).drop("_salt", "_r1")
