"""Column expressions that use only built-in Spark functions, avoiding Python UDF overhead.

Each takes its operands as column names or Spark SQL expressions and returns a ``Column``.
"""
