"""Structured Streaming jobs that update warehouse tables as new data arrives."""
