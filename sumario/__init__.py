"""sumario: reporting over a fleet of case-management databases with PySpark.

Every fleet table carries the database it came from in a ``db`` column, and
report parameters, query manifests and version requests are tables too, so work
that would otherwise loop over databases runs as one distributed plan.

Packages:

* ``sumario.sources``   -- declared schemas, table loading, CSV and JDBC sources.
* ``sumario.functions`` -- Column -> Column helpers (text dates, fleet scope, labels).
* ``sumario.operators`` -- DataFrame -> DataFrame building blocks and reports.
* ``sumario.plans``     -- end-to-end jobs that read a folder of tables and write results.
* ``sumario.streaming`` -- Structured Streaming versions of the freshness and count jobs.
"""

__all__ = ["session"]
