"""Batch jobs that update warehouse tables."""
