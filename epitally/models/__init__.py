"""Curve fits, forecasts and risk scores."""
