"""Monthly demand forecasting and purchase planning on Apache Spark."""

__version__ = "0.1.0"
