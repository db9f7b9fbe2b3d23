"""Structured Streaming jobs: incremental COVID-19 roll-up and API request rates."""
