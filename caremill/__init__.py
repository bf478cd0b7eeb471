"""Caremill: load, validate and analyse patient records on Apache Spark."""

__version__ = "0.1.0"
