"""Detect credentials in text with fixed rules for known formats and a neural network for the rest."""
