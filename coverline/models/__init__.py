"""Ratings, forecasts and other statistical models."""
