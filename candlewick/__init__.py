"""Spark ETL jobs that turn raw cryptocurrency market data into cleaned tables and reports."""

__version__ = "0.1.0"
