"""Structured Streaming jobs: the ledger and its totals kept current from streamed inputs."""
