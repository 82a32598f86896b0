"""Small builders for the DuckDB statements that state what a job returns.

The statements are independent re-statements of each job, used by the test
suite to check the Spark results row by row on the same raw tables. DuckDB's
``round`` works on the binary double while Spark rounds the shortest decimal
text of the double half up, so rounding goes through that decimal text here.
"""

from __future__ import annotations


def r(expr: str, scale: int) -> str:
    """Half-up rounding of a double the way Spark's ``round`` does it."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {scale}) AS DOUBLE)"


def div(numerator: str, denominator: str) -> str:
    """Double division that is NULL for a zero denominator."""
    return f"(CAST(({numerator}) AS DOUBLE) / NULLIF(({denominator}), 0))"


def cnt(predicate: str) -> str:
    """Rows where the predicate holds, 0 when none (also over all-NULL predicates)."""
    return f"CAST(SUM(CASE WHEN {predicate} THEN 1 ELSE 0 END) AS BIGINT)"


def bsum(expr: str) -> str:
    return f"CAST(SUM({expr}) AS BIGINT)"


def phase(over: str = '"over"') -> str:
    return (f"CASE WHEN {over} <= 6 THEN 'Powerplay' WHEN {over} >= 7 AND {over} <= 15 THEN 'Middle' "
            f"ELSE 'Death' END")


def legal(extras_type: str = "extras_type") -> str:
    return f"({extras_type} IS NULL OR {extras_type} NOT IN ('wides', 'noballs'))"


CREDITED = "('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket')"


def credited(prefix: str = "") -> str:
    return f"({prefix}is_wicket = 1 AND {prefix}dismissal_kind IN {CREDITED})"


def counted(prefix: str = "") -> str:
    return (f"({prefix}is_wicket = 1 AND ({prefix}dismissal_kind IS NULL "
            f"OR {prefix}dismissal_kind <> 'retired hurt'))")


def overs(legal_balls: str) -> str:
    return f"(CAST(({legal_balls}) // 6 AS VARCHAR) || '.' || CAST(({legal_balls}) % 6 AS VARCHAR))"
