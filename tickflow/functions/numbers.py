"""Number handling: lenient price parsing, Java's double notation, and sums that any order of rows gives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Decimal notation, or the words JSON writers use for what is no finite number.
_NUMBER = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*\z"


def to_double(text: Column) -> Column:
    """The double a JSON price denotes: a number, or a string holding one.

    Non-numeric text such as ``''``, ``'abc'`` or ``'true'`` gives null, as do
    Java's own notations (``1.5d``, ``0x1p3``).
    """
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def is_finite(x: Column) -> Column:
    """True for a double that is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def round_half_up(x: Column, scale: int) -> Column:
    """Round to ``scale`` decimals, halves away from zero; ``-0.0`` becomes ``0.0``."""
    return F.round(x, scale) + F.lit(0.0)


# Java prints a double as plain decimals inside [1e-3, 1e7) and in
# computerized scientific notation outside it.
_PLAIN_MIN_EXP = -3
_PLAIN_MAX_EXP = 6
_SCI = r"^-?([0-9])(?:\.([0-9]+))?e([+-][0-9]+)$"


def _shortest_scientific(x: Column) -> Column:
    """``x`` in ``%.Ne`` form with the fewest digits that still read back as ``x``."""
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda p: F.call_function(
            "format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("e")), x
        ),
    )
    return F.element_at(F.filter(candidates, lambda s: s.try_cast("double") == x), 1)


def _searched_java_text(x: Column) -> Column:
    """Java notation built from the shortest ``%.Ne`` digits (the slow path)."""
    sci = _shortest_scientific(x)
    lead = F.regexp_extract(sci, _SCI, 1)
    rest = F.regexp_replace(F.regexp_extract(sci, _SCI, 2), "0+$", "")
    exp = F.regexp_extract(sci, _SCI, 3).cast("int")
    digits = F.concat(lead, rest)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))

    whole = F.substring(F.rpad(digits, exp + 1, "0"), 1, exp + 1)
    tail = F.substring(digits, exp + 2, 400)
    plain_big = F.concat(whole, F.lit("."), F.when(tail == "", F.lit("0")).otherwise(tail))
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, plain_big).otherwise(plain_small)
    scientific = F.concat(
        lead,
        F.lit("."),
        F.when(rest == "", F.lit("0")).otherwise(rest),
        F.lit("E"),
        exp.cast("string"),
    )
    body = F.when((exp >= _PLAIN_MIN_EXP) & (exp <= _PLAIN_MAX_EXP), plain).otherwise(scientific)
    return F.concat(sign, body)


def java_double_text(x: Column) -> Column:
    """Render a double the way Java's ``String.valueOf(double)`` reads.

    Uses the shortest digits that parse back to the same value, written
    plain with at least one fractional digit when ``1e-3 <= |x| < 1e7``
    (``110.0``, ``0.0037``) and as ``d.dddE±n`` otherwise (``1.0E7``,
    ``1.5E-5``). Null prints as ``null``, like Java string concatenation.

    The JVM's own ``Double.toString`` (Spark's cast to string) has exactly
    this layout and is the shortest form except, on older JVMs, for some
    values it prints with 16 or more digits, and for subnormals. Only those
    take the slower search over ``%.Ne`` precisions.
    """
    text = x.cast("string")
    mantissa = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)", 1), r"^[0.]+|\.", "")
    suspicious = (F.length(mantissa) >= 16) | ((F.abs(x) < F.lit(1e-300)) & (x != 0))
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))) | (x == 0), text)
        .when(suspicious, _searched_java_text(x))
        .otherwise(text)
    )


def steady_sum(value: Column) -> Column:
    """The sum of doubles, the same in every bit however the rows are partitioned.

    Values are added as decimals of 18 places, which add up exactly in any
    order. A group with values or a sum beyond 10^20 gets the plain sum.
    """
    exact = value.try_cast("decimal(38,18)")
    whole = F.when(F.count(exact) == F.count(value), F.try_sum(exact).cast("double"))
    return F.coalesce(whole, F.sum(value))
