"""Readers and writers for input tables, crawled pages, the posting store, rejects and exports."""
