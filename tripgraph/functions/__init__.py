"""Column-expression builders. Everything here returns a ``Column`` made only of
Spark built-in functions, so it stays inside whole-stage code generation and
works the same on batch and streaming DataFrames."""
