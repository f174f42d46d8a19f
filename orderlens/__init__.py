"""A marketplace order warehouse on PySpark: landing layer, star schema, summary tables, marts and quality gates."""
