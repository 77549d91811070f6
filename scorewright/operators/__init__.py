"""DataFrame-to-DataFrame operators: ingest, keyed sums, windows, running scans and panes."""
