"""Event-based models: churn, purchase propensity, segmentation, forecasting and recommendations."""
