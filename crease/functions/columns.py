"""Column helpers: flags, bands, rates, lenient casts and cricket-specific keys.

Every helper returns a built-in Spark ``Column`` so expressions stay inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.schemas import BOWLER_CREDITED_KINDS, ILLEGAL_EXTRAS

__all__ = [
    "col", "flag", "band", "count_where", "sum_where", "split_by", "pct", "per_over", "ratio",
    "guarded_ratio", "pair_key", "phase", "overs_text", "is_legal", "is_credited_wicket",
    "is_counted_wicket", "as_double", "as_truncated_int", "iso_date", "missing", "balls_quota",
    "points",
]


def col(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def flag(predicate: Column) -> Column:
    """1 when ``predicate`` holds, else 0 (a NULL predicate gives 0)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def band(value: Column | str, low: float, high: float | None = None) -> Column:
    """Flag for the half-open range ``low <= value < high`` (no upper bound when ``high`` is None)."""
    value = col(value)
    predicate = value >= low if high is None else (value >= low) & (value < high)
    return flag(predicate)


def count_where(predicate: Column) -> Column:
    """Aggregate: rows where ``predicate`` is true, 0 when none are."""
    return F.count_if(predicate)


def sum_where(predicate: Column, value: Column | str) -> Column:
    """Aggregate: sum of ``value`` where ``predicate`` holds, adding 0 elsewhere."""
    return F.sum(F.when(predicate, col(value)).otherwise(F.lit(0)))


def split_by(category: Column | str, label: str, value: Column | str) -> Column:
    """``value`` when ``category`` equals ``label`` exactly, else NULL."""
    return F.when(col(category) == label, col(value))


def pct(numerator: Column | str, denominator: Column | str, scale: int | None = 2) -> Column:
    """``numerator / denominator * 100`` rounded half up; NULL when the denominator is 0."""
    value = F.try_divide(col(numerator), col(denominator)) * 100
    return value if scale is None else F.round(value, scale)


def per_over(runs: Column | str, balls: Column | str, scale: int | None = 2) -> Column:
    """Runs per six-ball over, ``runs / (balls / 6)``; NULL when there are no balls."""
    value = F.try_divide(col(runs), col(balls) / 6)
    return value if scale is None else F.round(value, scale)


def ratio(numerator: Column | str, denominator: Column | str, scale: int | None = 2) -> Column:
    """``numerator / denominator`` rounded half up; NULL when the denominator is 0."""
    value = F.try_divide(col(numerator), col(denominator))
    return value if scale is None else F.round(value, scale)


def guarded_ratio(numerator, denominator, scale: int = 2, fallback: Column | None = None) -> Column:
    """Rounded ratio when the denominator is positive, else ``fallback`` (NULL by default)."""
    result = F.when(col(denominator) > 0, F.round(col(numerator) / col(denominator), scale))
    return result.otherwise(fallback) if fallback is not None else result


def pair_key(a: Column | str, b: Column | str, sep: str = "_") -> Column:
    """Order-free key of two names: the binary-smaller name first; a NULL name is left out."""
    a, b = col(a), col(b)
    return F.when(a < b, F.concat_ws(sep, a, b)).otherwise(F.concat_ws(sep, b, a))


def phase(over: Column | str, powerplay_last: int = 6, middle_last: int = 15) -> Column:
    """Innings phase by over number: Powerplay, Middle, otherwise Death (NULL over included)."""
    over = col(over)
    return (F.when(over <= powerplay_last, F.lit("Powerplay"))
            .when((over > powerplay_last) & (over <= middle_last), F.lit("Middle"))
            .otherwise(F.lit("Death")))


def overs_text(legal_balls: Column | str) -> Column:
    """Cricket overs notation of a legal-ball count: 22 balls give '3.4'."""
    balls = col(legal_balls)
    return F.concat(F.floor(balls / 6).cast("string"), F.lit("."), (balls % 6).cast("string"))


def is_legal(extras_type: Column | str = "extras_type") -> Column:
    """A legal delivery: neither a wide nor a no-ball (an unknown type counts as legal)."""
    kind = col(extras_type)
    return kind.isNull() | ~kind.isin(*ILLEGAL_EXTRAS)


def is_credited_wicket(is_wicket="is_wicket", dismissal_kind="dismissal_kind") -> Column:
    """A wicket credited to the bowler under standard scoring."""
    return (col(is_wicket) == 1) & col(dismissal_kind).isin(*BOWLER_CREDITED_KINDS)


def is_counted_wicket(is_wicket="is_wicket", dismissal_kind="dismissal_kind") -> Column:
    """A wicket that ends an innings' count: any dismissal except retiring hurt."""
    kind = col(dismissal_kind)
    return (col(is_wicket) == 1) & (kind.isNull() | (kind != "retired hurt"))


def missing(text: Column | str) -> Column:
    """NULL or the text 'NA', the two ways raw files mark a missing value."""
    text = col(text)
    return text.isNull() | (text == "NA")


def as_double(text: Column | str) -> Column:
    """Numeric text as a double; any other text gives NULL instead of an error."""
    return col(text).try_cast("double")


def as_truncated_int(text: Column | str) -> Column:
    """Numeric text truncated toward zero to an int; other text gives NULL."""
    return col(text).try_cast("double").try_cast("int")


def iso_date(text: Column | str) -> Column:
    """A date from text of the exact form yyyy-MM-dd; any other text or an impossible day gives NULL."""
    text = col(text)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))


def balls_quota(target_overs: Column | str) -> Column:
    """Legal balls allowed by an overs figure: 9.3 overs is 57 balls."""
    overs = col(target_overs)
    whole = F.floor(overs)
    return (whole * 6 + F.round((overs - whole) * 10)).cast("bigint")


def points(wins: Column | str, no_results: Column | str, per_win: int = 2, per_no_result: int = 1) -> Column:
    """League points from wins and no-results."""
    return col(wins) * per_win + col(no_results) * per_no_result
