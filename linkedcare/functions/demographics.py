"""Cleaning rules for demographic fields used in matching and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkedcare.functions.cells import is_present, let, strip
from linkedcare.functions.dates import _as_date, parse_iso_ymd

# UK postcode shape, written without the separating spaces.
POSTCODE_COMPACT = r"^[A-Z]{1,2}[0-9]{1,2}[A-Z]?[0-9][A-Z]{2}$"
# UK postcode shape as validators accept it (any case, optional spaces before the inward code).
POSTCODE_PATTERN = r"(?i)^[A-Z]{1,2}[0-9]{1,2}[A-Z]? *[0-9][A-Z]{2}$"


def is_valid_postcode(c: Column) -> Column:
    """Stripped value has the postcode shape, in any case. Never null."""
    return F.coalesce(strip(c).rlike(POSTCODE_PATTERN), F.lit(False))


def clean_postcode(c: Column) -> Column:
    """Spaces removed, upper case, one space before the inward code; null when not a postcode."""
    compact = strip(F.upper(F.regexp_replace(c, " ", "")))
    ok = F.coalesce(compact.rlike(POSTCODE_COMPACT), F.lit(False))
    outward = compact.substr(F.lit(1), F.length(compact) - 3)
    return F.when(ok, F.concat(outward, F.lit(" "), F.substring(compact, -3, 3)))


def title_case(c: Column) -> Column:
    """Python-style title case: each run of letters starts upper case, the rest is lower case.

    ``smith-jones`` becomes ``Smith-Jones`` and ``o'brien`` becomes ``O'Brien``;
    Spark's ``initcap`` only splits on spaces.
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    def title(run: Column) -> Column:
        # A letter whose upper case is several letters (German sharp s) keeps only the first upper.
        first = F.upper(F.substring(run, 1, 1))
        return F.concat(F.substring(first, 1, 1), F.lower(F.substring(first, 2, 8)),
                        F.lower(F.substring(run, 2, 1 << 30)))
    cased = F.transform(runs, title)
    return F.array_join(cased, "")


def clean_name(c: Column) -> Column:
    """Stripped and title-cased; blank becomes null."""
    return let(strip(c), lambda s: F.when(F.length(s) > 0, title_case(s)))


def clean_sex(c: Column) -> Column:
    """Lower case and stripped; blank becomes null. Any other value passes."""
    s = strip(F.lower(c))
    return F.when(F.length(s) > 0, s)


def clean_birth_date(c: Column, as_of) -> Column:
    """The original text when it is a real ``yyyy-m-d`` date not after ``as_of``, else null."""
    d = parse_iso_ymd(c)
    return F.when(d <= _as_date(as_of), c)


def is_allowed_value(c: Column, allowed) -> Column:
    """Stripped value is one of ``allowed`` (case-sensitive). Never null."""
    return F.coalesce(is_present(c) & strip(c).isin(*allowed), F.lit(False))
