"""meteospark: hourly weather observations as Spark DataFrame jobs.

The package turns weather-service responses into typed rows, loads them into a
first-write-wins audit store and an append-only analytic store, and derives a
staging view, daily/weekly/profile/extreme-weather marts, data-quality checks and
operational reports.  Every transformation is a DataFrame plan that Catalyst
optimises; Python runs inside tasks only where a remote service must be called.

Layout:

* ``functions``  Column expressions: labels, rounding, calendar, severity rules.
* ``sources``    Declared schemas, table readers, request planning, payload parsing,
                 the HTTP fetcher and the JDBC writer.
* ``operators``  DataFrame -> DataFrame building blocks: newest-version dedup,
                 audit conformance and idempotent insert, store writes, checks.
* ``plans``      The models (staging and the four marts), reports and batch jobs.
* ``streaming``  Structured Streaming versions of ingest and the live marts.
"""

__version__ = "0.1.0"
