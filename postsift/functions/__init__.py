"""Column -> Column builders: text rules, probabilities, losses, hashing."""
