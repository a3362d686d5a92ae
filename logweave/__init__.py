"""logweave: traffic, login and page-visit log analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``functions``  – column expressions (literal splitting, strict number and time
  parsing) and DataFrame helpers such as exact global numbering;
* ``sources``    – readers that turn text log folders or line tables into typed
  DataFrames;
* ``operators``  – the analytic building blocks (traffic totals, rankings,
  session pairing, interval joins, URL popularity, data-quality checks);
* ``sinks``      – text report writers and file maintenance jobs;
* ``plans``      – end-to-end jobs and the named queries over a folder of tables;
* ``streaming``  – incremental versions of the totals and session jobs;
* ``config``     – session settings and the shared checkpoint folder;
* ``files``      – folder checks on the cluster's file system.

``python -m logweave`` lists and runs the named queries.
"""

__version__ = "0.1.0"
