"""Column expressions and the rule data the extractors are made of."""
