"""Idempotent multi-step batch jobs that maintain persisted tables."""
