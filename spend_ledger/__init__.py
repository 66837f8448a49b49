"""Spark pipelines that consolidate households' card statements and cash entries into one categorised ledger."""

__version__ = "0.1.0"
