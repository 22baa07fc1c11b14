"""Lift models and rankers, composed from Spark ML estimators."""
