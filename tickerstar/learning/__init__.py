"""Imputation, anomaly detection, clustering and forecasting models for the scraped data."""
