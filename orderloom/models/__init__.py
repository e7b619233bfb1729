"""Scoring, forecasting, clustering and recommendation models trained on order history."""
