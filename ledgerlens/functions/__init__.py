"""Column expressions: line fields, acceptance rules, periods and units."""
