"""Patient identifiers: ten digits with a modulus-11 check digit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkedcare.functions.cells import let, remove_whitespace


def normalise_identifier(c: Column) -> Column:
    """Identifier with all whitespace removed (hyphens and other characters stay)."""
    return remove_whitespace(c)


def check_digit_ok(n: Column) -> Column:
    """True when ``n`` is ten ASCII digits whose tenth is the modulus-11 check digit.

    The first nine digits are weighted 10 down to 2; check = 11 - (sum mod 11),
    where 11 reads as 0 and 10 is never valid. Never null.
    """
    digits = [F.ascii(F.substring(n, i, 1)) - 48 for i in range(1, 11)]
    total = digits[0] * 10
    for i in range(1, 9):
        total = total + digits[i] * (10 - i)
    check = F.lit(11) - F.pmod(total, F.lit(11))
    check = F.when(check == 11, F.lit(0)).otherwise(check)
    ok = n.rlike(r"^[0-9]{10}$") & (check != 10) & (check == digits[9])
    return F.coalesce(ok, F.lit(False))


def is_valid_identifier(c: Column) -> Column:
    """Whitespace-free form of the cell passes the check digit test."""
    return F.coalesce(let(normalise_identifier(c), check_digit_ok), F.lit(False))


def clean_identifier(c: Column) -> Column:
    """Whitespace-free identifier when valid, else null."""
    return let(normalise_identifier(c), lambda n: F.when(check_digit_ok(n), n))
