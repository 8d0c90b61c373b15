"""DataFrame-to-DataFrame steps: cleaning, upsert, extract replay, checks."""
