"""Load, validate and analyse taxi and for-hire trip records with Spark."""

__version__ = "0.1.0"
