"""Ready-made jobs over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs with their
declared schemas, and returns the result as a DataFrame.  The parameters a deployment
sets (report day, dashboard target, grid, alert rule) come from
:mod:`vaultwatch.plans.settings`.
"""
