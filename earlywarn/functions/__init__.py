"""Spark SQL expressions shared by the rest of the library.

Expressions are SQL strings, so feature definitions can be plain constants that need no
SparkSession, and a hundred-column projection takes one call to the JVM instead of thousands.
"""
