"""Data-quality jobs: repeated deliveries, unreadable stamps, unmatched keys, reconciliation."""
