"""Column expressions for parsing, geospatial calculations, and mart scores and labels."""
