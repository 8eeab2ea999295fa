"""Column expressions: predicates, binning, lookups, rounding and formatting.

All but ``float_text`` are built from Spark's own functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode white space as in Python's str.split(): ASCII controls and space,
# NEL, NBSP, Ogham space, the U+2000 block, line/paragraph separators,
# narrow NBSP, medium math space, ideographic space and the four
# information separators U+001C to U+001F.
WHITESPACE_CLASS = (
    "\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def column(name: str) -> Column:
    """The column of exactly this name, which may hold dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def any_present(*cols: str | Column) -> Column:
    """True when at least one of the columns is not NULL."""
    out = None
    for c in cols:
        term = col_of(c).isNotNull()
        out = term if out is None else out | term
    return out


def contains_any(text: Column, needles: Sequence[str]) -> Column:
    """OR of substring tests; NULL text gives false."""
    out = F.lit(False)
    for needle in needles:
        out = out | F.coalesce(text.contains(needle), F.lit(False))
    return out


def keyword_match(text: str | Column, patterns: Sequence[str],
                  unless: Mapping[str, str] | None = None) -> Column:
    """Case-insensitive LIKE alternatives, each with an optional exclusion.

    ``patterns`` are SQL LIKE patterns matched against the lower-cased text;
    ``unless`` maps a pattern to a LIKE pattern that cancels it.  NULL text
    never matches.
    """
    lowered = F.lower(col_of(text))
    unless = unless or {}
    out = F.lit(False)
    for pattern in patterns:
        term = lowered.like(pattern)
        if pattern in unless:
            term = term & ~lowered.like(unless[pattern])
        out = out | F.coalesce(term, F.lit(False))
    return out


def cut(value: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]``; outside the edges gives NULL."""
    v = col_of(value)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (v > F.lit(lo)) & (v <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def band(value: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Left-closed bins ``[edges[i-1], edges[i])`` open at both extremes.

    ``labels`` has one more entry than ``edges``: the first label is for
    values below ``edges[0]``, the last for values at or above ``edges[-1]``.
    NULL stays NULL.
    """
    v = col_of(value)
    out = F.when(v.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        out = out.when(v < F.lit(edge), F.lit(label))
    return out.otherwise(F.lit(labels[-1]))


def flag(predicate: Column) -> Column:
    """A predicate as a 0/1 tinyint; NULL propagates."""
    return predicate.cast("tinyint")


def map_values(value: str | Column, mapping: Mapping[str, str]) -> Column:
    """Dictionary lookup; an unknown or NULL key gives NULL."""
    pairs = []
    for key, val in mapping.items():
        pairs += [F.lit(key), F.lit(val)]
    return F.try_element_at(F.create_map(*pairs), col_of(value))


def smoothed_ratio(a: str | Column, b: str | Column) -> Column:
    """``a / (b + 1)`` as a double; a zero denominator gives NULL instead of an error."""
    return F.try_divide(col_of(a).cast("double"), col_of(b).cast("double") + F.lit(1.0))


def range_midpoint(lo: str | Column, hi: str | Column) -> Column:
    """Mean of both bounds, or the one present, as a double."""
    lo, hi = col_of(lo).cast("double"), col_of(hi).cast("double")
    return F.coalesce((lo + hi) / F.lit(2.0), lo, hi)


def doubled_midpoint(lo: str | Column, hi: str | Column) -> Column:
    """Twice the midpoint as an exact decimal: ``lo + hi``, or twice the bound present."""
    lo, hi = col_of(lo).cast("decimal(38,0)"), col_of(hi).cast("decimal(38,0)")
    return F.coalesce(lo + hi, lo * F.lit(2), hi * F.lit(2))


def tab_count(text: str | Column) -> Column:
    """Number of TAB characters: length minus the length without tabs."""
    t = col_of(text)
    return F.length(t) - F.length(F.replace(t, F.lit("\t"), F.lit("")))


def split_words(text: str | Column) -> Column:
    """Split on runs of Unicode white space, keeping no empty tokens."""
    return F.regexp_extract_all(col_of(text), F.lit(f"[^{WHITESPACE_CLASS}]+"), 0)


def round_money(value: str | Column) -> Column:
    """Round a double to cents from its exact binary value (2.675 gives 2.67), as Python's ``round(x, 2)``.

    Values close to a half cent (relative distance below 1e-9) go through
    ``format_number``, which rounds the exact binary expansion half-to-even.
    All others are rounded as decimals: they are too far from a half cent
    for the shortest decimal text and the exact value to round differently,
    and decimal rounding costs about half as much.  From 1e16 on doubles have no
    cents.  The result is decimal(38,2); values that it cannot hold give NULL.
    """
    x = col_of(value)
    scaled = x * F.lit(200.0)
    nearest = F.rint(scaled)
    near_half_cent = ((F.abs(scaled - nearest) <= F.abs(scaled) * F.lit(1e-9) + F.lit(1e-9))
                      & (F.pmod(nearest, F.lit(2.0)) == 1.0))
    exact = F.replace(F.format_number(x, 2), F.lit(","), F.lit("")).try_cast("decimal(38,2)")
    fast = F.round(x.try_cast("decimal(38,12)"), 2).try_cast("decimal(38,2)")
    return (F.when(x.isNull() | F.isnan(x), F.lit(None).cast("decimal(38,2)"))
            .when(F.abs(x) >= 1e16, x.try_cast("decimal(38,2)"))
            .when(near_half_cent, exact)
            .otherwise(fast))


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for integer-valued ``a`` and positive ``b``, as a decimal."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def exact_mean_rounded(total: Column, count: Column, digits: int = 0) -> Column:
    """Exact mean ``total / count`` rounded half away from zero to ``digits``.

    ``total`` must be an integer-valued decimal or long; the rounding is
    done in integer arithmetic, so no intermediate rounding can flip a tie.
    NULL when ``count`` is 0.
    """
    scale = 10 ** digits
    t = total.cast("decimal(38,0)") * F.lit(scale)
    n = count.cast("decimal(38,0)")
    mag = floor_div(F.abs(t) * F.lit(2) + n, n * F.lit(2))
    signed = F.when(t < 0, -mag).otherwise(mag)
    value = signed.cast("decimal(38,0)") / F.lit(scale)
    return F.when(count > 0, value)


@F.pandas_udf(StringType())
def _shortest(numbers: pd.Series) -> pd.Series:
    return numbers.map(repr)


def float_text(value: str | Column) -> Column:
    """The shortest text that reads back as the same double: 100.0, 12.5, 1e+16, 1e-05.

    Spark's own text is that of its Java version, which is often longer for large numbers, so
    the text comes from an Arrow-batched Python function.
    """
    return F.when(col_of(value).isNotNull(), _shortest(col_of(value).cast("double")))
