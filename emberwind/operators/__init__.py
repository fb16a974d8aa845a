"""General-purpose DataFrame operators that handle skew by spreading hot keys across tasks."""
