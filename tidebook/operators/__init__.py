"""General-purpose DataFrame operators designed to tolerate data skew."""
