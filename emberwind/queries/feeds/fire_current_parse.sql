SELECT * EXCLUDE (discovered_ms) FROM ${polled_fires}
