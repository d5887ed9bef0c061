"""Column-level functions: pricing arithmetic and text normalisation."""
