"""Weather, air-quality and wildfire analytics for any number of cities, on PySpark."""

__version__ = "0.1.0"
