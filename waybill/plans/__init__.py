"""Query plan patterns that stay balanced under heavy key skew."""
