"""Structured Streaming jobs: continuous raw loading and incrementally kept totals."""
