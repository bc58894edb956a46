"""Text-corpus operators: cleaning, deduplicating, scoring and packing documents for model training.

Nothing else in the library imports this subpackage.
"""
