"""gridcast: regional power-grid analytics and forecasting on Spark.

The package turns raw grid feeds (plant, substation, transmission-line and
hourly balance records) into regional summaries and monthly generation
series, then fits and compares per-region forecasting models.  Every job is a
DataFrame plan; Python runs only inside grouped pandas functions whose input
is one region's monthly series.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
