"""Readers that parse raw lines, responses and pages into typed rows."""
