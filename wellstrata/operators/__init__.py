"""Dataset-agnostic table operators. Each stays parallel under heavy key skew."""
