"""ML models trained on the cleaned tables: clustering, factors, forecasting and anomaly scoring."""
