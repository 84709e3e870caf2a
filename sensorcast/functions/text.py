"""Parsing and printing numbers as text, with built-in Spark expressions.

Parsing is gated by a regular expression before the cast, because Spark's
cast also accepts forms a reading line must reject (``inf``, ``1d``, a
Unicode minus is rejected either way).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: $ would also match before a final line break.
# A decimal or scientific number (sign, digits, optional point and fraction,
# optional exponent) or one of the three special values, exact case.
NUMBER_PATTERN = r"^([+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)\z"
# A whole number, as an epoch timestamp is written.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strip_ws(c: Column) -> Column:
    """Remove surrounding spaces, tabs and carriage returns."""
    return F.btrim(c, F.lit(" \t\r"))


def numeric_fields_pattern(n: int) -> str:
    """A line whose first ``n`` comma-separated fields are numbers, each
    optionally padded with spaces, tabs or CRs; anything may follow a
    further comma. One anchored pattern checks a whole line in one pass."""
    ws = "[ \\t\\r]*"
    num = "(?:[+-]?[0-9]+(?:\\.[0-9]*)?(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)"
    field = ws + num + ws
    return "(?s)^(?:" + field + ",){" + str(n - 1) + "}" + field + "(?:,.*)?\\z"


def is_number(c: Column) -> Column:
    """True when the (already trimmed) text is a number; NULL stays NULL."""
    return c.rlike(NUMBER_PATTERN)


def to_double(c: Column) -> Column:
    """The double a number text denotes, or NULL when it is not a number."""
    return F.when(is_number(c), c.try_cast("double"))


# Below this magnitude doubles are subnormal and carry fewer digits.
_MIN_NORMAL = 2.2250738585072014e-308


def _bind(value: Column, body) -> Column:
    """Evaluate ``body(x)`` with ``x`` bound once to ``value``.

    Keeps an intermediate from being copied into every place it is used,
    which would multiply the expression tree (and its cost) many times.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _scientific(v: Column, digits: int) -> Column:
    """The nearest decimal of so many digits, as ``d.dddE<n>``.

    ``format_number`` rounds by the exact binary value, where ``format_string`` rounds Java's
    decimal text once more. Only doubles that fit a bigint lose digits before they are rounded;
    as they are whole from 2^53 on, they are printed as integers there.
    """
    pattern = F.lit("0" + ("." + "0" * (digits - 1) if digits > 1 else "") + "E0")
    whole = (F.abs(v) >= F.lit(2.0**53)) & (F.abs(v) < F.lit(2.0**63))
    return F.when(whole, F.call_function("format_number", v.try_cast("bigint"), pattern)).otherwise(F.call_function("format_number", v, pattern))


def _one_up(s: Column) -> Column:
    """The next decimal away from zero with as many digits."""
    digits = (F.regexp_replace(F.regexp_extract(s, "^-?([0-9.]+)E", 1), r"\.", "").cast("bigint") + 1).cast("string")
    return F.concat(F.regexp_extract(s, "^-?", 0), F.substring(digits, 1, 1), F.lit("."), F.substring(digits, 2, 20), F.regexp_extract(s, "E.*$", 0))


def _first_round_trip(v: Column, digits: list[int]) -> Column:
    """The first form of v, by numbers of digits, that reads back as v; else 17 digits."""
    if not digits:
        # Doubles lie closer below a power of two than above it. There the nearest decimal of
        # 16 digits can read back as the double below, and the next one as the power itself.
        return _bind(_one_up(_scientific(v, 16)), lambda s: F.when(s.cast("double") == v, s).otherwise(_scientific(v, 17)))
    d = digits[0]
    return _bind(
        _scientific(v, d),
        lambda s: F.when(s.cast("double") == v, s).otherwise(_first_round_trip(v, digits[1:])),
    )


def _shortest_scientific(v: Column) -> Column:
    """Shortest round-tripping ``d.dddE<n>`` form.

    For normal doubles a 15-digit form that reads back is, once trailing
    zeros go, the shortest; otherwise 16 digits, else 17. Subnormal doubles
    hold fewer digits, so every length from 1 up is tried for them.
    """
    return F.when(F.abs(v) < F.lit(_MIN_NORMAL), _first_round_trip(v, list(range(1, 18)))).otherwise(
        _first_round_trip(v, [15, 16])
    )


def _layout(sci: Column, v: Column) -> Column:
    """Lay a ``d.dddE<n>`` string out as Java prints doubles."""

    def with_digits(parts: Column) -> Column:
        digits, exp = parts["digits"], parts["exp"]
        n = F.length(digits)
        int_part = F.when(n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n))).otherwise(
            F.substring(digits, F.lit(1), exp + 1)
        )
        frac_part = F.when(n <= exp + 1, F.lit("0")).otherwise(F.substring(digits, exp + 2, F.lit(1000)))
        plain = F.when(exp >= 0, F.concat(int_part, F.lit("."), frac_part)).otherwise(
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
        )
        mant_frac = F.when(n > 1, F.substring(digits, F.lit(2), F.lit(1000))).otherwise(F.lit("0"))
        scientific = F.concat(F.substring(digits, 1, 1), F.lit("."), mant_frac, F.lit("E"), exp.cast("string"))
        a = F.abs(v)
        sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
        return F.concat(sign, F.when((a >= 1e-3) & (a < 1e7), plain).otherwise(scientific))

    def split(s: Column) -> Column:
        raw = F.regexp_replace(F.regexp_extract(s, r"^-?([0-9])\.?([0-9]*)E", 0), r"[^0-9]", "")
        digits = F.regexp_replace(raw, "0+$", "")
        return F.struct(
            F.when(digits == "", F.lit("0")).otherwise(digits).alias("digits"),
            F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int").alias("exp"),
        )

    return _bind(split(sci), with_digits)


def _significant_digits(java: Column) -> Column:
    mantissa = F.regexp_extract(java, r"^-?([0-9.]+)", 1)
    return F.length(F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "^0+|0+$", ""))


def value_text(v: Column) -> Column:
    """Shortest decimal text that reads back as the same double.

    Laid out as Java prints doubles: at least one fraction digit, plain
    when 0.001 <= |v| < 1e7, else ``d.dddE<n>`` (``1.0E9``, ``1.0E-4``);
    ``NaN``, ``Infinity`` and ``-Infinity`` as such. Spark's own cast
    gives this text except for rare values whose Java form carries 16 or
    more significant digits without needing them, and for subnormal
    values; only those are reprinted from the shortest round-tripping
    scientific form. The common path is a plain cast.
    """
    java = v.cast("string")
    tiny = (F.abs(v) < F.lit(_MIN_NORMAL)) & (v != F.lit(0.0))
    # Fewer than 17 characters cannot hold 16 significant digits plus a point.
    suspect = (F.length(java) >= 17) | tiny

    def settle(x: Column) -> Column:
        jv, val = x["java"], x["v"]
        is_tiny = (F.abs(val) < F.lit(_MIN_NORMAL)) & (val != F.lit(0.0))
        keep = (_significant_digits(jv) < 16) & ~is_tiny
        return F.when(keep, jv).otherwise(_layout(_shortest_scientific(val), val))

    rare = _bind(F.struct(java.alias("java"), v.alias("v")), settle)
    return F.when(suspect, rare).otherwise(java)
