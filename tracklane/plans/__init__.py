"""Named jobs: each reads the tables of a folder and returns its result.

Every job takes ``(spark, folder)`` plus keyword parameters with defaults,
so a scheduler can run any of them by name.
"""
