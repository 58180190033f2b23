"""The account-master snapshots: currency history, conflicts, gaps and as-of lookups."""
