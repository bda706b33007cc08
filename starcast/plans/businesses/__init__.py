"""Business feature engineering and rating models."""
