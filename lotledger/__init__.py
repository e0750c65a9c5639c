"""Spark reports and checks over utility billing and metering tables.

Start with :func:`lotledger.sources.load_tables` to read the six tables, then
call a report from :mod:`lotledger.plans.reports` or an operator from
:mod:`lotledger.operators`. :mod:`lotledger.plans.jobs` holds ready-to-run
jobs that take a Spark session and the folder holding the tables.
"""

__version__ = "0.1.0"
