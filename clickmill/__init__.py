"""Spark features, models and ensembles for click-through rate prediction on ad impression logs."""

__version__ = "0.1.0"
