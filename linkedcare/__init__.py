"""linkedcare: Spark jobs for linked health data.

Patient feeds are refined layer by layer (raw, cohort-filtered, pseudonymised,
canonical, derived). Every job here is a DataFrame-to-DataFrame transform or a
plan over Parquet tables, so Catalyst and the cluster do the heavy lifting.
"""

__version__ = "0.1.0"
