"""Declared schemas of the raw (bronze) tables and the fixed values the cleaning rules use.

Raw files are always read with these schemas, never with inference, so a
changed or malformed file surfaces as a typed NULL or a quarantined row rather
than a silently different table.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS, DT = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.DateType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_MATCHES = _struct(
    ("id", L), ("season", S), ("city", S), ("date", S), ("match_type", S), ("player_of_match", S),
    ("venue", S), ("team1", S), ("team2", S), ("toss_winner", S), ("toss_decision", S), ("winner", S),
    ("result", S), ("result_margin", S), ("target_runs", S), ("target_overs", S), ("super_over", S),
    ("method", S), ("umpire1", S), ("umpire2", S), ("loaded_at", TS), ("source_file", S),
)

RAW_DELIVERIES = _struct(
    ("match_id", L), ("inning", I), ("batting_team", S), ("bowling_team", S), ("over", I), ("ball", I),
    ("batter", S), ("bowler", S), ("non_striker", S), ("batsman_runs", I), ("extra_runs", I),
    ("total_runs", I), ("extras_type", S), ("is_wicket", I), ("player_dismissed", S),
    ("dismissal_kind", S), ("fielder", S), ("loaded_at", TS),
)

RAW_BALL_FEED = _struct(("event_id", L), ("match_id", L), ("received_at", TS), ("payload", S))

RAW_MATCH_CORRECTIONS = _struct(
    ("change_id", L), ("match_id", L), ("op", S), ("changed_at", TS), ("winner", S), ("result", S),
    ("result_margin", S), ("method", S), ("player_of_match", S),
)

RAW_PLAYERS = _struct(
    ("player_id", L), ("player_name", S), ("full_name", S), ("country", S), ("born", DT),
    ("batting_hand", S), ("bowling_style", S), ("role", S),
)

RAW_VENUES = _struct(
    ("venue_alias", S), ("venue_id", L), ("venue_name", S), ("city", S), ("country", S),
    ("capacity", I), ("opened_year", I),
)

RAW_SCHEMAS = {
    "cricket_matches": RAW_MATCHES,
    "deliveries": RAW_DELIVERIES,
    "ball_feed": RAW_BALL_FEED,
    "match_corrections": RAW_MATCH_CORRECTIONS,
    "players": RAW_PLAYERS,
    "venues": RAW_VENUES,
}

# Columns each raw table always carries; a landed row without them cannot be used.
REQUIRED_COLUMNS = {
    "cricket_matches": ["id", "loaded_at", "source_file"],
    "deliveries": ["match_id", "inning", "over", "ball", "batter", "bowler", "non_striker",
                   "batting_team", "bowling_team", "batsman_runs", "extra_runs", "total_runs",
                   "is_wicket", "loaded_at"],
    "ball_feed": ["event_id", "match_id", "received_at", "payload"],
    "match_corrections": ["change_id", "match_id", "op", "changed_at"],
    "players": ["player_id", "player_name", "full_name", "batting_hand", "role"],
    "venues": ["venue_alias", "venue_id", "venue_name", "city", "country"],
}

# Sentinels that replace a real NULL in the silver tables (text such as 'NA' is kept).
MATCH_DEFAULTS = {"city": "Unknown", "player_of_match": "No Award", "method": "Normal", "winner": "No Result"}
DELIVERY_DEFAULTS = {"extras_type": "none", "player_dismissed": "not_out", "dismissal_kind": "not_out",
                     "fielder": "none"}

# Silver column orders.
SILVER_MATCH_COLUMNS = [
    "id", "season", "city", "date", "match_type", "player_of_match", "venue", "team1", "team2",
    "toss_winner", "toss_decision", "winner", "result", "result_margin", "target_runs", "target_overs",
    "is_super_over", "method", "umpire1", "umpire2", "match_year", "match_month",
]
SILVER_DELIVERY_COLUMNS = [
    "match_id", "inning", "batting_team", "bowling_team", "over", "ball", "batter", "bowler",
    "non_striker", "batsman_runs", "extra_runs", "total_runs", "extras_type", "is_wicket",
    "player_dismissed", "dismissal_kind", "fielder", "is_boundary", "is_six", "is_four",
]
# Match context that enrichment appends to each ball.
MATCH_CONTEXT_COLUMNS = ["id", "season", "match_year", "match_month", "venue", "city"]

# Dismissal kinds credited to the bowler under standard scoring.
BOWLER_CREDITED_KINDS = ["caught", "bowled", "lbw", "stumped", "caught and bowled", "hit wicket"]
# Dismissal kinds reported as columns of the season breakdown, with their column names.
DISMISSAL_KIND_COLUMNS = [
    ("caught", "caught"), ("bowled", "bowled"), ("lbw", "lbw"), ("run out", "run_out"),
    ("stumped", "stumped"), ("caught and bowled", "caught_and_bowled"), ("hit wicket", "hit_wicket"),
    ("retired hurt", "retired_hurt"),
]
# Extras kinds reported as columns of the extras breakdown.
EXTRAS_KINDS = ["wides", "noballs", "byes", "legbyes", "penalty"]
# Extras that are not legal deliveries.
ILLEGAL_EXTRAS = ["wides", "noballs"]
