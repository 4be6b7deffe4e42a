"""Spark-native retail repricing: features, rule-based price decisions,
catalog upkeep and best-seller watchlists as DataFrame jobs."""

from pricecraft.config import RunConfig

__all__ = ["RunConfig"]
