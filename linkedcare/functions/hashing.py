"""SHA-256 digests and HMAC-SHA256 keys built from Spark's ``sha2``."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linkedcare.functions.secrets import scalar, secret_row

_BLOCK = 64  # SHA-256 block size in bytes


def sha256_hex(c: Column) -> Column:
    """Lower-case hex SHA-256 of a binary (or UTF-8 text) column."""
    return F.sha2(c, 256)


def hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    """Inner and outer HMAC pads (RFC 2104) for a SHA-256 key."""
    if len(key) > _BLOCK:
        import hashlib

        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


class HmacKey:
    """An HMAC-SHA256 key whose pads reach the plan only through scalar subqueries."""

    def __init__(self, spark: SparkSession, key: bytes):
        inner, outer = hmac_pads(key)
        row = secret_row(spark, {"ipad": inner, "opad": outer})
        self.ipad = scalar(row, "ipad")
        self.opad = scalar(row, "opad")

    def hex_digest(self, message: Column) -> Column:
        """Lower-case hex HMAC-SHA256 of ``message`` (binary or UTF-8 text); null for null."""
        msg = message.cast("binary")
        inner = F.unhex(F.sha2(F.concat(self.ipad, msg), 256))
        return F.sha2(F.concat(self.opad, inner), 256)
