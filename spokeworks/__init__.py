"""Load, maintain and analyse keyed bike-share tables on Apache Spark."""

__version__ = "0.1.0"
