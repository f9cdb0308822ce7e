"""Reports on cards, crawls, logs and stored postings. Each takes DataFrames and returns a DataFrame."""
