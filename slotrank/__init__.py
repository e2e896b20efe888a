"""Session-based re-ranking of search result lists on Spark."""

__version__ = "0.1.0"
