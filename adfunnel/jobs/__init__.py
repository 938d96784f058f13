"""Runnable jobs.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``session_log``, ``customer_history``, ``stage_codes`` as Parquet) and returns
a DataFrame.  Jobs that maintain tables write them under a fresh run folder
in the session's shared folder (see ``adfunnel.session``) and return what the
written table holds.
"""
