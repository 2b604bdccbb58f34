"""Merchant-level transaction analysis and merchant name matching."""
