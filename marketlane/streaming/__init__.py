"""Structured Streaming jobs: lifecycle events, order intake, catalog uploads and live reports."""
