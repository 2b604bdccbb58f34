"""Output sinks: scratch storage, tables written in batches, and the catalog."""
