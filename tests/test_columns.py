"""Column functions agree with plain-Python statements of the same rules."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkedcare.functions.dates import age_years, parse_dd_mon_yy
from linkedcare.functions.demographics import clean_name, clean_postcode, clean_sex
from linkedcare.functions.identifiers import clean_identifier
from linkedcare.operators.clinical import normal_cdf


def python_identifier(value):
    if value is None:
        return None
    n = "".join(value.split())
    if len(n) != 10 or not all("0" <= ch <= "9" for ch in n):
        return None
    check = 11 - sum(int(d) * (10 - i) for i, d in enumerate(n[:9])) % 11
    check = 0 if check == 11 else check
    return n if check != 10 and check == int(n[9]) else None


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


digits = st.text(alphabet="0123456789 ", min_size=8, max_size=13)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(digits, st.text(max_size=12), st.none()), min_size=1, max_size=40))
def test_identifier_rule(spark, values):
    valid = ["9434765919", "943 476 5919", " 9434765919\t", "4010232137", "0000000000"]
    values = values + valid
    assert one_column(spark, values, clean_identifier) == [python_identifier(v) for v in values]


names = st.text(alphabet="abcXYZ éÉ'-ß\t", max_size=15)


@settings(max_examples=5, deadline=None)
@given(st.lists(names, min_size=1, max_size=30))
def test_name_title_case(spark, values):
    values = values + ["o'brien", "SMITH-JONES", "van der berg", "  ", "mcdonald"]
    expected = [v.strip().title() or None for v in values]
    assert one_column(spark, values, clean_name) == expected


def test_sex_and_postcode(spark):
    sexes = [" Male ", "F", "  ", None, "UNKNOWN"]
    assert one_column(spark, sexes, clean_sex) == ["male", "f", None, None, "unknown"]
    pcs = ["sw1a1aa", " SW1A  1AA ", "BN22 4ZB", "NG102ZE", "tall", "", None, "A1 1AA"]
    assert one_column(spark, pcs, clean_postcode) == ["SW1A 1AA", "SW1A 1AA", "BN22 4ZB", "NG10 2ZE", None, None,
                                                      None, "A1 1AA"]


def test_gp_dates_and_centuries(spark):
    values = ["27-Jun-85", "7-jul-12", "01-Jan-50", "29-Feb-00", "29-Feb-01", "31-Apr-90", "1985-06-27", "27-Jun-1985"]
    plain = one_column(spark, values, parse_dd_mon_yy)
    assert plain == [dt.date(1985, 6, 27), dt.date(2012, 7, 7), dt.date(2050, 1, 1), dt.date(2000, 2, 29),
                     None, None, None, None]
    recent = one_column(spark, values, lambda c: parse_dd_mon_yy(c, dt.date(2025, 7, 1)))
    assert recent[2] == dt.date(1950, 1, 1) and recent[1] == dt.date(2012, 7, 7)


def test_age_with_leap_day_birthdays(spark):
    dobs = [dt.date(2004, 2, 29), dt.date(2007, 7, 1), dt.date(2007, 7, 2), None]
    got = one_column(spark, dobs, lambda c: age_years(c, dt.date(2025, 2, 28)), "date")
    assert got == [20, 17, 17, None]
    got = one_column(spark, dobs, lambda c: age_years(c, dt.date(2025, 3, 1)), "date")
    assert got[0] == 21


def test_normal_cdf_to_double_precision(spark):
    zs = [-9.5, -6.0, -3.1, -1.0, -0.2, 0.0, 0.7, 1.96, 4.2, 8.5]
    got = one_column(spark, zs, normal_cdf, "double")
    for z, p in zip(zs, got):
        assert math.isclose(p, 0.5 * math.erfc(-z / math.sqrt(2)), rel_tol=1e-12, abs_tol=1e-15)
