"""Column expressions for type conversions, market metrics, JSON documents and nested types."""
