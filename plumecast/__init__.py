"""Air-quality features, forecasts and health alerts for many stations, on Apache Spark."""

__version__ = "0.1.0"
