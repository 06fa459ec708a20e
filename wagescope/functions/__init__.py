"""Column builders: classification rules, text parsing, keys and pay conversion."""
