"""Column-level functions: surrogate keys, digests and JSON field readers."""
