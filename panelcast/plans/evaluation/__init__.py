"""Jobs that compute metrics, ensembles and prediction intervals from logged forecasts."""
