"""Batch and streaming analytics on Spark for payment cards and a block ledger."""

__version__ = "0.1.0"
