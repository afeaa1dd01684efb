"""Statistical models fitted on the logs: effects, predictions, forecasts and budgets."""
