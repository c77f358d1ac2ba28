"""End-to-end jobs: each reads the raw tables under a root folder and runs one pattern.

Every job is a function ``(spark, root) -> DataFrame``. Jobs that persist state
write under the session's checkpoint folder and return the rows they wrote.
"""
