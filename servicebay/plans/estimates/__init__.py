"""Sketch-based approximations and model-based estimates."""
