"""Predictions, scores, segments and forecasts."""
