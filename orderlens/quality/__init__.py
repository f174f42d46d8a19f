"""Data quality gates between warehouse layers, and the comparisons they use."""
