"""Store reports and metrics."""
