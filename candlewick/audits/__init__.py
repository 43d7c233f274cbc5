"""Data quality reports on ingested, dropped and missing records."""
