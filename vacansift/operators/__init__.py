"""DataFrame transformations: ingestion stages and skew-resistant general-purpose operators."""
