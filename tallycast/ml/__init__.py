"""Encoding, data splitting, training and validation for the winner prediction model."""
