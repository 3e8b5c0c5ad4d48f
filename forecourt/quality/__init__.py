"""Data quality audits for the feeds and the model: rules, the data catalog, expected domains and row reconciliation."""
