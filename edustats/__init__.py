"""edustats: Spark jobs for an online course platform.

The package turns the platform's raw tables (chapter views, the course
catalog, service logs, exam results and subtitle files) into reports:
course completion scores, log level and month counts, exam statistics,
keyword rankings, ingest tables with quarantine, streaming versions of the
main counters, and a few learned models.

Every job is a plain function that takes DataFrames (or a session and
paths) and returns a DataFrame, so it runs unchanged on a laptop or a
cluster. Expressions stay inside Spark's built-in functions; Python runs
inside tasks only where Spark has no operator for the job.
"""

__version__ = "0.1.0"
