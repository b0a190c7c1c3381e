"""Demand forecasting: features, splits, metrics, boosted trees, SHAP, scoring."""
