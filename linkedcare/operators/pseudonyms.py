"""Pseudonyms: deterministic AES-SIV per field, keyed hashes and master ids.

A pseudonym is URL-safe padded base64 of AES-SIV over the value's UTF-8 bytes,
with associated data binding it to the field label and key version. Equal
values in the same field give equal pseudonyms, so pseudonymised datasets
still join; a pseudonym moved to another field, or altered, fails to decrypt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.functions import siv
from linkedcare.functions.cells import is_absent_identifier
from linkedcare.functions.hashing import HmacKey
from linkedcare.functions.identifiers import clean_identifier
from linkedcare.operators.quality import first_error
from linkedcare.sources.feeds import FeedSpec


#: Bytes of input that keep one task busy with encryption anyway.
TASK_BYTES = 128 << 20


def spread_small_input(df: DataFrame) -> DataFrame:
    """``df`` over all task slots if it is too small to fill them by itself; larger inputs stay as they are.

    A table of a few megabytes often is a single Parquet row group, which one task would encrypt alone. The size
    is Spark's own estimate from the plan; nothing runs for it.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) >= slots * TASK_BYTES:
        return df
    return df.repartition(slots)


class Pseudonymiser:
    """A key ring: versions to AES-SIV keys, and the version new pseudonyms use.

    With ``spread_small``, small inputs are dealt over all task slots before encryption. Rows are never moved otherwise.
    """

    def __init__(self, spark: SparkSession, keys: dict[str, bytes], current: str, algorithm: str = "aes-siv", spread_small: bool = False):
        if current not in keys:
            raise ValueError(f"current key version {current!r} is not in the key ring")
        self.current = current
        self.algorithm = algorithm
        self.spread_small = spread_small
        self._keys = {v: siv.SivKey(spark, k) for v, k in keys.items()}

    @property
    def versions(self) -> list[str]:
        """Current version first, then the others in ring order."""
        return [self.current] + [v for v in self._keys if v != self.current]

    def constants(self, label: str, version: str | None = None) -> Column:
        version = version or self.current
        return self._keys[version].constants(siv.associated_data(label, version, self.algorithm))

    def pseudonymise(self, df: DataFrame, columns: dict[str, str], version: str | None = None,
                     sources: dict[str, Column] | None = None) -> DataFrame:
        """Replace each column with its pseudonym; ``columns`` maps column -> field label.

        ``sources`` optionally gives the plaintext expression for a column (for
        example the identifier with whitespace removed). Row count never changes.
        """
        sources = sources or {}
        jobs = [(sources.get(c, F.col(c)), c, self.constants(label, version)) for c, label in columns.items()]
        return siv.encrypt_columns(spread_small_input(df) if self.spread_small else df, jobs)

    def reidentify(self, df: DataFrame, column: str, label: str, plaintext: str = "plaintext",
                   version: str = "key_version") -> DataFrame:
        """Add the plaintext and the key version that opened it, trying the current key first.

        Values that no key opens (tampered, another field's, not base64) get nulls.
        """
        attempts = [(v, self.constants(label, v)) for v in self.versions]
        return siv.decrypt_column(df, F.col(column), attempts, plaintext, version)

    def rotate(self, df: DataFrame, column: str, label: str, out: str) -> DataFrame:
        """Re-encrypt ``column`` under the current key; values no key opens become null."""
        opened = self.reidentify(df, column, label, "_plain", "_ver")
        return self.pseudonymise(opened, {out: label}, sources={out: F.col("_plain")}).drop("_plain", "_ver")


def pseudonymise_nullable(ps: Pseudonymiser, df: DataFrame, column: str, label: str, out: str) -> DataFrame:
    """Pseudonym of ``column`` in ``out``; null, empty and any-case nan/none/null stay null."""
    src = F.when(~is_absent_identifier(F.col(column)), F.col(column))
    return ps.pseudonymise(df, {out: label}, sources={out: src})


def pseudonymise_feed(ps: Pseudonymiser, lines: DataFrame, spec: FeedSpec) -> tuple[DataFrame, DataFrame]:
    """Validate feed lines; pseudonymise the six identifying fields of valid lines.

    Returns (pseudonymised valid lines, rejects ``row_id, error``). Validation
    comes first, so no cipher work is spent on rejected lines. The identifier is
    pseudonymised without its whitespace; other values as they are. Each field's
    label is its column name.
    """
    checked = lines.withColumn("_error", first_error(spec))
    rejects = checked.where(F.col("_error").isNotNull()).select("row_id", F.col("_error").alias("error"))
    valid = checked.where(F.col("_error").isNull()).drop("_error")
    fields = {c: c for c, _, _ in spec.rules}
    ident = spec.identifier
    out = ps.pseudonymise(valid, fields, sources={ident: clean_identifier(F.col(ident))})
    return out, rejects


def hmac_master_id(spark: SparkSession, df: DataFrame, key: bytes, column: str = "nhs_number",
                   out: str = "master_id") -> DataFrame:
    """Permanent join key: hex HMAC-SHA256 of the valid whitespace-free identifier, else null."""
    return df.withColumn(out, HmacKey(spark, key).hex_digest(clean_identifier(F.col(column))))


def salted_master_id(df: DataFrame, salt: str, column: str = "nhs_number", out: str = "master_id") -> DataFrame:
    """Salted SHA-256 of the valid whitespace-free identifier, else null (weaker than the HMAC id)."""
    ident = clean_identifier(F.col(column))
    return df.withColumn(out, F.when(ident.isNotNull(), F.sha2(F.concat(ident, F.lit(salt)), 256)))


def recipient_ids(spark: SparkSession, master_ids: DataFrame, secret: bytes, systems: list[str]) -> DataFrame:
    """Per distinct master id and recipient system: HMAC(secret, master_id + system).

    Recipients get ids that cannot be linked with one another without the secret.
    """
    key = HmacKey(spark, secret)
    ids = master_ids.where(F.col("master_id").isNotNull()).select("master_id").distinct()
    per = ids.select("master_id", F.explode(F.array(*[F.lit(s) for s in systems])).alias("system"))
    return per.select("master_id", "system", key.hex_digest(F.concat("master_id", "system")).alias("recipient_id"))


def identifier_counts(lines: DataFrame, column: str = "nhs_number") -> DataFrame:
    """Lines per valid whitespace-free identifier (aggregated before any per-value hashing)."""
    return (lines.select(clean_identifier(F.col(column)).alias("identifier"))
            .where(F.col("identifier").isNotNull())
            .groupBy("identifier").agg(F.count(F.lit(1)).alias("n")))


def link_datasets(spark: SparkSession, left: DataFrame, right: DataFrame, key: bytes,
                  left_name: str = "gp_rows", right_name: str = "sft_rows") -> DataFrame:
    """Master ids present in both datasets, with the number of lines on each side.

    Lines are counted per identifier first, so the keyed hash runs once per
    distinct identifier rather than once per line.
    """
    a = hmac_master_id(spark, identifier_counts(left), key, "identifier").groupBy("master_id").agg(
        F.sum("n").cast("bigint").alias(left_name))
    b = hmac_master_id(spark, identifier_counts(right), key, "identifier").groupBy("master_id").agg(
        F.sum("n").cast("bigint").alias(right_name))
    return a.join(b, "master_id")


def audit_pseudonyms(spark: SparkSession, ps: Pseudonymiser, subject: DataFrame, other: DataFrame,
                     old: str, new: str, master_key: bytes, label: str = "nhs_number") -> DataFrame:
    """Determinism, collisions and joinability of the subject's identifier pseudonyms.

    ``identifiers`` distinct identifiers; ``pseudonyms_v1`` distinct pseudonyms
    under ``old``; ``collisions`` their difference; then the subject lines whose
    ``old`` pseudonym meets the other dataset's ``old`` pseudonyms, its ``new``
    pseudonyms (rotation breaks the join), and whose master id meets the other's.
    Each key is computed once per distinct identifier. Both sides list their keys as rows of (comparison, key), so
    that one join serves all comparisons, and its conditions read finished keys instead of the encryption behind them.
    """
    mine = identifier_counts(subject)
    mine = ps.pseudonymise(mine, {"p_old": label}, version=old, sources={"p_old": F.col("identifier")})
    mine = hmac_master_id(spark, mine, master_key, "identifier", "m")
    theirs = ps.pseudonymise(identifier_counts(other).select("identifier"), {"q_old": label}, version=old,
                             sources={"q_old": F.col("identifier")})
    theirs = ps.pseudonymise(theirs, {"q_new": label}, version=new, sources={"q_new": F.col("identifier")})
    theirs = hmac_master_id(spark, theirs, master_key, "identifier", "qm")

    def keys(same_key: str, across_keys: str, master: str) -> Column:
        compared = {"same_key": same_key, "across_keys": across_keys, "master": master}
        return F.inline(F.array(*[F.struct(F.lit(k).alias("compared"), F.col(c).alias("key")) for k, c in compared.items()]))

    met = theirs.select(keys("q_old", "q_new", "qm")).distinct().withColumn("met", F.lit(True))
    joined = mine.select("n", keys("p_old", "p_old", "m")).join(met, ["compared", "key"], "left")
    own = F.col("compared") == "same_key"
    return joined.agg(
        F.count_if(own).alias("identifiers"),
        F.count_distinct(F.when(own, F.col("key"))).alias("pseudonyms_v1"),
        *[F.sum(F.when(F.col("met") & (F.col("compared") == k), F.col("n")).otherwise(0)).cast("bigint").alias(f"joinable_{k}")
          for k in ("same_key", "across_keys", "master")],
    ).select("identifiers", "pseudonyms_v1", (F.col("identifiers") - F.col("pseudonyms_v1")).alias("collisions"),
             "joinable_same_key", "joinable_across_keys", "joinable_master")
