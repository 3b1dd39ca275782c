"""Text keys and percentage text.

Grouping keys ignore case, Unicode width and surrounding white space: NFKC normalisation,
trimming and lower-casing, as Python's ``unicodedata.normalize("NFKC", s).strip().lower()``.
Spark has no NFKC function, but Spark 4 ships ICU4J (for collations), whose static
``Normalizer.compose(text, true)`` is NFKC; ``reflect`` calls it inside the JVM, and only for
non-ASCII text (ASCII is already NFKC).  No Python runs over the rows.  ICU may follow a
newer Unicode version than Python; the two agree on every character Python's tables assign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that str.strip() removes: Unicode White_Space plus the separators \x1c-\x1f.
_SPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"


def _nfkc(text: Column) -> Column:
    icu = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(True))
    return F.when(text.rlike(r"^[\x00-\x7F]*\z"), text).otherwise(F.when(text.isNotNull(), icu))


def text_key(text: Column) -> Column:
    """NFKC-normalised, trimmed, lower-cased text; NULL stays NULL."""
    return F.lower(F.regexp_replace(_nfkc(text), rf"^{_SPACE}+|{_SPACE}+\z", ""))


def with_text_key(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``, the :func:`text_key` of ``col``."""
    return df.withColumn(out, text_key(F.col(col)))


def format_percent(x: Column, digits: int = 0, sign_space: bool = False) -> Column:
    """A ratio as percentage text, like Python's ``f"{x:.{digits}%}"``.

    Digits are rounded from the exact binary value of ``x * 100``, ties to even; no
    thousands separators.  ``sign_space`` puts one space before a non-negative number.
    NULL and NaN give NULL, infinity gives ``inf%``.
    """
    p = x.cast("double") * F.lit(100.0)
    body = F.replace(F.translate(F.format_number(p, digits), ",", ""), F.lit("\u221e"), F.lit("inf"))
    if sign_space:
        # The sign is read from the text, so negative zero keeps its '-' and gets no space.
        body = F.when(body.startswith("-"), body).otherwise(F.concat(F.lit(" "), body))
    return F.when(~F.isnan(p), F.concat(body, F.lit("%")))


def report_line(model_name: Column, accuracy: Column, epochs: Column) -> Column:
    """The status sentence 'Model <name> reached <pct> accuracy after <n> epoches.'

    The template's wording, including its spelling, is kept exactly; any NULL field gives NULL.
    """
    return F.concat(
        F.lit("Model "), model_name, F.lit(" reached "), format_percent(accuracy, 0),
        F.lit(" accuracy after "), epochs.cast("string"), F.lit(" epoches."),
    )
