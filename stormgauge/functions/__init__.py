"""Column expressions: text repair, numerals, timestamps and seeded hashing.

Every function here maps Columns to a Column built only from Spark's built-in
expressions, so it stays inside whole-stage code generation.
"""
