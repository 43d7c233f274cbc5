"""Market reports computed from the cleaned tables."""
