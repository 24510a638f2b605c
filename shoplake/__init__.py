"""shoplake: ingest, validation, insert-only loading and sales analytics for
retail upload data, written as Spark DataFrame jobs.

Sub-packages:

* ``sources``    - reading entity tables and CSV upload folders, writing reports
* ``functions``  - column expressions: validation rules, date typing, statistics
* ``operators``  - reusable table operators: rule evaluation, key checks,
                   the batch-ordered insert-only load, the stored-table layout
* ``plans``      - the queries a data team runs: loads, reports, sales analytics,
                   audits and the refresh jobs that write them out
* ``streaming``  - the same loads and aggregates as Structured Streaming jobs
"""

__version__ = "0.1.0"
