"""Column expressions shared by the cleaning and analytics jobs (all JVM-side built-ins)."""

from crease.functions.columns import (
    col,
    flag,
    band,
    count_where,
    sum_where,
    split_by,
    pct,
    per_over,
    ratio,
    guarded_ratio,
    pair_key,
    phase,
    overs_text,
    is_legal,
    is_credited_wicket,
    is_counted_wicket,
    as_double,
    as_truncated_int,
    iso_date,
    missing,
    balls_quota,
    points,
)
