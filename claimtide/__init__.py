"""Health-insurance claim analytics on PySpark: from raw claim events to billing-fraud signals."""

__version__ = "0.1.0"
