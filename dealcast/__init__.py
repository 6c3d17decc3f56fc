"""Demand analytics for classified ads on Apache Spark: features, profiles, models and ensembles."""

__version__ = "0.2.0"
