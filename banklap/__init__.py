"""banklap: track-cycling race analytics on Spark.

Race history, rider entries, archived race pages, weather forecasts and the
ticket ledger are processed as DataFrame plans, so one code path serves a
single race day or the full history on a cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
