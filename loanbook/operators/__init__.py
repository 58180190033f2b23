"""DataFrame -> DataFrame steps of the ledger and of its reports."""
