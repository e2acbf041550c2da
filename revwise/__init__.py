"""revwise: revenue analytics and 30-day forecasting on Spark.

Invoice lines become daily revenue series for every country and for the
total; the series feed reports, window features, moving-average, boosted-tree,
ARIMA and random-forest forecasts, backtests, a daily store and run logs.
Every operator takes and returns DataFrames that hold all series at once,
keyed by ``series_id``.
"""

__version__ = "0.1.0"
