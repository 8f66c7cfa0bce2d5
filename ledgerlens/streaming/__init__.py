"""Structured Streaming jobs: current order state, line validation, live scorecard."""
