"""Unit conversion for body measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# unit -> (dimension, factor to the dimension's base unit); length in cm, mass in kg.
# 1 inch = 2.54 cm and 1 pound = 0.45359237 kg exactly.
UNITS = {
    "in": ("length", 2.54), "inches": ("length", 2.54), "[in_i]": ("length", 2.54),
    "cm": ("length", 1.0), "m": ("length", 100.0), "mm": ("length", 0.1),
    "lb": ("mass", 0.45359237), "lbs": ("mass", 0.45359237), "[lb_av]": ("mass", 0.45359237),
    "kg": ("mass", 1.0), "g": ("mass", 0.001),
}


def _lookup(unit: Column, part: int) -> Column:
    expr = None
    for name, spec in UNITS.items():
        expr = (F.when(unit == name, F.lit(spec[part])) if expr is None
                else expr.when(unit == name, F.lit(spec[part])))
    return expr


def convert(value: Column, unit: Column, target: Column) -> Column:
    """``value`` in ``unit`` expressed in ``target``; equal units pass even if unknown; else null."""
    same_dim = _lookup(unit, 0) == _lookup(target, 0)
    factor = _lookup(unit, 1) / _lookup(target, 1)
    converted = F.when(unit == target, value).when(F.coalesce(same_dim, F.lit(False)), value * factor)
    return converted
