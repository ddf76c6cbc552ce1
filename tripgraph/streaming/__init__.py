"""Structured Streaming jobs: live cohort cell counts, log de-duplication, replay."""
