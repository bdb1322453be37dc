"""Result operators: functions from input DataFrames to a lazy result.

Inputs use the column names of the declared schemas
(``plateflow.sources.tables.SCHEMAS``). Every operator is a single Catalyst
plan of built-in expressions; none collects rows to the driver.
"""
