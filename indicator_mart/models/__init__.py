"""Models trained on the mart: forecasting, peer clustering, imputation and anomaly scoring."""
