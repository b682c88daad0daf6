"""Raw feed cells: null tokens, stripping and presence tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that feed writers use for an absent value. "NA" and "nan" are data.
NULL_TOKENS = ("", "NULL", "null", "None")

# Identifier texts the cohort filter treats as absent (compared in lower case).
ABSENT_IDENTIFIERS = ("nan", "none", "null")

# Unicode whitespace as Python's str.strip() sees it.
_WS = r"[\s\x1c-\x1f]"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and apply ``body`` to it.

    Column functions that use their input many times would otherwise copy a
    complex input expression into every use; binding it as a lambda variable
    keeps the expression tree, and generated code, small.
    """
    return F.get(F.transform(F.array(value), body), 0)


def is_missing(c: Column) -> Column:
    """True when the cell is null or one of the null tokens (never null itself)."""
    return c.isNull() | c.isin(*NULL_TOKENS)


def nullify_tokens(c: Column) -> Column:
    """The cell, or null when it is a null token."""
    return F.when(~is_missing(c), c)


def strip(c: Column) -> Column:
    """Remove leading and trailing whitespace of every kind (Spark's trim keeps tabs)."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def remove_whitespace(c: Column) -> Column:
    """Remove all whitespace, inside and around the value."""
    return F.regexp_replace(c, rf"(?U){_WS}+", "")


def is_present(c: Column) -> Column:
    """A value that is not blank after stripping; false for null."""
    return F.coalesce(F.length(strip(c)) > 0, F.lit(False))


def is_absent_identifier(c: Column) -> Column:
    """Null, empty, or any-case nan / none / null."""
    return c.isNull() | (c == "") | F.lower(c).isin(*ABSENT_IDENTIFIERS)
