"""Validation, type inference and profiling for the raw lines of CSV exports."""
