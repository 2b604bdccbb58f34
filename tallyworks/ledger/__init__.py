"""Process pages, transactions, blocks and addresses from a paginated block ledger feed."""
