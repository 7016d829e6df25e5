"""Column expressions shared by the operators.

Every helper returns a ``Column`` built from Spark's own functions, so the work
stays inside the JVM and whole-stage code generation.
"""
