"""Models trained on workforce history, as alternatives to the rule-based formulas."""
