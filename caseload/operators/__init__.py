"""Generic DataFrame transformations with no health-specific logic."""
