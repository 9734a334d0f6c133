"""General-purpose, skew-resistant DataFrame operators: no single task receives all rows of a hot key."""
