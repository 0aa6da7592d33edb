"""Forecasting models. A fitted model is either a table with one row per series or a pooled Spark ML model."""
