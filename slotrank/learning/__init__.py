"""Gradient-boosted trees for ranking, trained by data-parallel passes on Spark."""
