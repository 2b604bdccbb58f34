"""Card spending analytics and transaction pattern detection."""
