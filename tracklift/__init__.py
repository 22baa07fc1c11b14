"""Estimate the engagement lift from promoting a track and rank a catalog by that lift, using Apache Spark."""

__version__ = "0.1.0"
