"""Batch jobs that build, refresh, validate and maintain the warehouse tables."""
