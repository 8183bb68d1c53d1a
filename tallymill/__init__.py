"""Product analytics, data quality, statistics, forecasting and model training as Spark jobs."""

__version__ = "0.1.0"
