"""Lenient and strict number parsing, truncation and safe division as column expressions.

The accepted syntax is Python's ``float()`` restricted to ASCII: optional white space,
an optional sign, digits with single underscores between them, an optional point with
digits on at least one side, an optional exponent, or ``inf``/``infinity``/``nan`` in any
case.  Spark's own cast is looser (``1d``, ``0x1p3``) and stricter (``1_000``), so every
parser checks the text against the pattern first and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ASCII white space accepted around a number: space, tab, LF, VT, FF, CR.
_WS = r"[ \t\n\x0B\f\r]"
# Single underscores may stand between digits.  They are checked and removed first: a pattern
# that repeats a group would recurse for every digit and overflow the stack on long text.
_MISPLACED = r"(^|[^0-9])_|_([^0-9]|\z)"
_DIGITS = r"[0-9]+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"

#: Full-text pattern of a number without underscores (Java regex; ``\z`` so a trailing line break is not special).
NUMBER_PATTERN = rf"^{_WS}*[+-]?(?:{_DECIMAL}|(?i:inf(?:inity)?|nan)){_WS}*\z"
#: Full-text pattern of a 64-bit integer's syntax (range is checked by the cast).
INTEGER_PATTERN = rf"^{_WS}*[+-]?{_DIGITS}{_WS}*\z"

_NAN_PATTERN = r"^[+-]?(?i:nan)\z"
_INF_PATTERN = r"^[+-]?(?i:inf(?:inity)?)\z"


def _core(text: Column) -> Column:
    """The number text without surrounding white space and underscores."""
    return F.regexp_replace(F.regexp_replace(text, rf"^{_WS}+|{_WS}+\z", ""), "_", "")


def _matches(text: Column, pattern: str) -> Column:
    return ~text.rlike(_MISPLACED) & F.replace(text, F.lit("_"), F.lit("")).rlike(pattern)


def is_number(text: Column) -> Column:
    """True when the text is a number, false otherwise; NULL for NULL text."""
    return _matches(text, NUMBER_PATTERN)


def number_value(text: Column) -> Column:
    """The correctly rounded double of number text; NULL when it is not a number."""
    core = _core(text)
    return (
        F.when(~is_number(text), F.lit(None).cast("double"))
        .when(core.rlike(_NAN_PATTERN), F.lit(float("nan")))
        .when(core.rlike(_INF_PATTERN),
              F.when(core.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(core.try_cast("double"))
    )


def to_float(text: Column, default: float = 0.0) -> Column:
    """Lenient parse: the number's double, or ``default`` for any other text and NULL."""
    return F.coalesce(number_value(text), F.lit(float(default)))


def is_integer(text: Column) -> Column:
    """True when the text is a whole number that fits in 64 bits."""
    return _matches(text, INTEGER_PATTERN) & _core(text).try_cast("long").isNotNull()


def integer_value(text: Column) -> Column:
    """The 64-bit integer of integer text; NULL otherwise."""
    return F.when(_matches(text, INTEGER_PATTERN), _core(text).try_cast("long"))


def strict_double(text: Column) -> Column:
    """Strict parse: NULL stays NULL, bad text fails the job with the text in the message."""
    return F.when(text.isNull(), F.lit(None).cast("double")).when(
        is_number(text), number_value(text)
    ).otherwise(F.raise_error(F.concat(F.lit("not a number: "), text)).cast("double"))


def strict_long(text: Column) -> Column:
    """Strict integer parse: NULL stays NULL, anything but a 64-bit integer fails the job."""
    return F.when(text.isNull(), F.lit(None).cast("long")).when(
        is_integer(text), integer_value(text)
    ).otherwise(F.raise_error(F.concat(F.lit("not an integer: "), text)).cast("long"))


def truncate_int(x: Column) -> Column:
    """Drop the fraction toward zero; NaN, infinities and NULL give NULL."""
    finite = ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.when(finite, x.try_cast("long") if hasattr(x, "try_cast") else x.cast("long"))


def percent_int(x: Column) -> Column:
    """A ratio as a whole percentage: ``x * 100`` in double precision, truncated."""
    return truncate_int(x.cast("double") * F.lit(100.0))


def numeric_or_none(dtype: T.DataType) -> bool:
    """Whether a column of this type takes part in arithmetic (numbers and booleans)."""
    return isinstance(dtype, (T.NumericType, T.BooleanType))


def safe_divide(n: Column, d: Column, default: float = 0.0) -> Column:
    """True division in double precision; ``default`` for a zero divisor or a NULL operand.

    A NaN operand gives NaN unless the divisor is zero.
    """
    nd, dd = n.cast("double"), d.cast("double")
    return F.when(nd.isNull() | dd.isNull() | (dd == 0), F.lit(float(default))).otherwise(nd / dd)
