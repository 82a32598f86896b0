"""Jobs paired with the DuckDB statements that state their results."""
from crease.plans import (
    blocks,
    innings,
)

# Jobs whose results are one row per ball; the slow row-by-row comparison runs on the smallest tables only.
PER_BALL = {"table_scan", "left_join_lookup", "fill_defaults", "indicator_flag", "range_bucket", "unordered_pair_key", "clean_deliveries", "enrich_deliveries", "deliveries_dedup", "score_progression", "bronze_ingest",
            "deliveries_incremental_merge", "chase_state", "feed_parse_quarantine",
            "star_schema_export", "balls_including_live"}
