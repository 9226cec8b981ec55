"""The library's jobs.

Each module holds DataFrame-to-DataFrame transforms, ``run_*`` functions that
apply them to the tables of a data folder, and for many of them a SQL text
stating the same result over tables registered as views (used by the tests).
"""
