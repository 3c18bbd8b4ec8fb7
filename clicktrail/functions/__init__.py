"""Column expressions: URL parts, host lists, search terms and page sections.

All of them are built-in Spark expressions (regular expressions, string and
higher-order array functions), so they run inside whole-stage code
generation without any Python per row.
"""
