"""Models trained on the data lake for imputation, forecasting and anomaly detection."""
