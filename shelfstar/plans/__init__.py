"""The price-survey warehouse: schemas, loads, quality checks and reports."""
