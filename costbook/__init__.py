"""costbook: project cost analytics on Spark.

Reports, listings, validation, batch changes, backups and estimates over the
project cost tables (projects, tasks, vendors, laborers, material purchases,
work sessions and their clock entries), written as DataFrame operations.
"""

__version__ = "0.1.0"
