"""Engagement and overuse-risk analytics for a social app, on Apache Spark."""

__version__ = "0.1.0"
