"""The ledger itself: receipt half, movement half and their union."""
