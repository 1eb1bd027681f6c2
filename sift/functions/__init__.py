"""Column-level functions (no shuffles): tags, time, vectors and NULL handling."""
