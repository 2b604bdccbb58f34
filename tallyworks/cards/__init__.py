"""Lifecycle of cards and their physical instances: ordering, shipping, activation, cancellation."""
