"""Column expressions. All use built-in Spark functions, so they run in the JVM.

Arguments of type ``str`` are column names or SQL expressions. Nearly every query uses these expressions, and
passing one SQL fragment to the JVM is far cheaper than making dozens of equivalent ``Column`` calls.
"""
