"""Football results, bookmaker odds and match predictions on Apache Spark."""

__version__ = "0.1.0"
