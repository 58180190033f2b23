"""Analytics over the booked ledger: totals, pivots, rankings and activity."""
