"""Storage for results: warehouse tables and shared scratch directories."""
