"""Marketing-campaign analytics on PySpark: build tables, reports and models from offer feeds."""

__version__ = "0.1.0"
