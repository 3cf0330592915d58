"""DataFrame-to-DataFrame operators: curation, analytics, quality and diagnostics."""
