"""Column expressions: time units, ISO weeks, rounding, labels and cell text.

Each helper returns a ``Column`` built from built-in Spark functions, so it
stays inside whole-stage code generation.
"""
