"""Models of declines, cancellations, card segments, ledger fees and ledger anomalies."""
