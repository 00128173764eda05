"""Operators that turn a raw document corpus into training data for language models."""
