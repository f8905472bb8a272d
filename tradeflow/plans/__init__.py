"""Ready-made reports and jobs, one function per query.

Each takes a Spark session and the folder holding the landed tables, plus the
query's own parameters, and returns a lazy DataFrame (jobs that must persist
their result write it first and return the written table).
"""
