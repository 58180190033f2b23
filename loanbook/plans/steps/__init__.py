"""Single steps of the ledger run on their own: scans, ids, components, joins and lookups."""
