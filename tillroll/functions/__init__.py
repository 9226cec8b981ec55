"""Column expressions: strict field tests, device types, amounts, report text."""
