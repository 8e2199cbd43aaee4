"""Column functions: liveness, rounding, calendar parts, labels and document numbers."""
