"""Fit, score and save models on samples with a feature tensor ``x`` and a label ``y``."""
