"""vaultwatch: backup-catalog analytics on Spark.

From tables or streams of backup job runs across many catalogs, vaultwatch finds the
latest backup of each job and level, totals the bytes and files of the jobs scheduled on
a day, turns those results into labelled metric samples, and answers the dashboard
questions asked of the stored samples: status counts, size rankings, failure reports and
alert states.  Every operator is a DataFrame-to-DataFrame function, so they compose with
``DataFrame.transform`` and run unchanged on a laptop or a large cluster.
"""

__version__ = "0.1.0"
