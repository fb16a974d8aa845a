"""ML models trained on the daily tables, as alternatives to the fixed formulas."""
