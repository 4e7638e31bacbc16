"""Gradient-boosted trees: settings, MLlib training, and inference with fitted or saved models."""
