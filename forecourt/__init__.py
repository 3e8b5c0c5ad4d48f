"""Fuel-market analytics on Apache Spark: from delivered files to an audited dimensional model."""

__version__ = "0.1.0"
