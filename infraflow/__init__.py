"""infraflow: Spark jobs for a self-service infrastructure request portal.

Requests, their event timelines, the team account registry and the command
logs (forms, webhooks, status callbacks, approvals, upgrade and onboarding
commands, CI file writes and plan results) are Parquet tables.  Every job is a
function from DataFrames to DataFrames built on Spark SQL, so the same code
runs on a laptop and on a cluster.

Layout:

* ``sources``    typed table reads, webhook parsing and signature checks
* ``functions``  reusable column expressions (JSON payloads, text, networks)
* ``operators``  the table operators (stats, folds, joins, planning, costs ...)
* ``plans``      named end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming versions of the live feeds
"""

__version__ = "0.1.0"
