"""Queries for the individual steps of the daily run, used to trace unexpected values.

Each query is named after an operator or column function and returns either that step's output
or its input and output side by side.
"""
