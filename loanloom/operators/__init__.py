"""Generic DataFrame operators with no lending-specific logic.

Each one replaces a plain Spark expression that would send a whole table, or all rows of one key,
through a single task.
"""
