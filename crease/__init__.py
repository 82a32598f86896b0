"""crease: ball-by-ball cricket analytics on Spark.

Raw match and ball files land as bronze tables, are cleaned into typed silver
tables and aggregated into gold analytics tables (scorecards, season tables,
partnerships, venues, toss and phase statistics), all as composable
``DataFrame -> DataFrame`` functions built from Spark's own operators.
"""

__version__ = "0.1.0"
