"""Column-level helpers used inside the operators."""
