"""Data sources and storage: feeds, files, archives, batches and tables."""
