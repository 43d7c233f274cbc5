"""The jobs that take data from API responses through bronze, silver and gold to dashboards."""
