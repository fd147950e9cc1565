"""Spark features and models for predicting whether a shopper will buy from a merchant again."""

__version__ = "0.1.0"
