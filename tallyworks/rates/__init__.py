"""Exchange rate ingestion and conversion to US dollars."""
