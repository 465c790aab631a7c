"""Learned models that complement the co-occurrence predictor."""
