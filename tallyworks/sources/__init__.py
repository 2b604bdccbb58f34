"""Readers for the input tables, CSV exports and the live ledger feed."""
