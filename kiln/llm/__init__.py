"""Operators that clean, search, score and encode text for model training."""
