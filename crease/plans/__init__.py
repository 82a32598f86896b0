"""Dataset jobs: silver cleaning, gold analytics, data quality, models and refreshes."""
