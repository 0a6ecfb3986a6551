"""Daily sales warehouse on Spark: staging loads, enrichment, day-partitioned history, marts and checks.

Subpackages:

* ``functions``: column functions for days, arrival times and labels;
* ``sources``: source tables, CSV, partner CSV lines and JDBC;
* ``operators``: DataFrame transforms and reports;
* ``plans``: the warehouse, its jobs and the runnable queries;
* ``streaming``: Structured Streaming jobs over arriving purchase files.
"""
