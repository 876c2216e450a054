"""caseledger: support-conversation analytics on Spark.

A landed log of chat-platform webhook events is routed, validated,
deduplicated and folded into support cases and daily message rollups; the
cases then feed a suite of reports (same-day attention, first-response time,
SLA, duration, resolution, abandonment, backlog, agent rankings and contact
hours). Everything is a ``DataFrame -> DataFrame`` function, so the same
operators serve batch jobs and Structured Streaming micro-batches.

Sub-packages:

* ``functions``  column expressions: rounding, local time, JSON type checks
* ``sources``    readers for the event log and the stored tables, BI export
* ``operators``  ingest, case reconstruction, rollups, filters, annotations
* ``plans``      the reports and the end-to-end jobs built from the operators
* ``streaming``  the incremental versions of the ingest, case and rollup jobs
"""

from caseledger.settings import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]
