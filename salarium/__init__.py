"""Job-vacancy salary analytics on Spark.

Postings with salary ranges in many currencies are cleaned, converted to
roubles at fixed or monthly rates and summarised by year, profession and
city.  Three rule sets ("profiles") exist side by side because the same
report has historically been defined three ways:

* ``strict``: raw text exports, complete rows only, fixed rates;
* ``frame``: typed postings, monthly rates, null salaries dilute means;
* ``sql``: stored single-precision tables and database-style rounding.

Everything is expressed with DataFrame operations so that Catalyst plans
the scans, joins and aggregations; no Python runs per row.
"""

__version__ = "0.1.0"
