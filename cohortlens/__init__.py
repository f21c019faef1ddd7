"""Spark analytics for a startup-accelerator directory.

The library reads the directory's eight datasets (companies, founders, industries, regions,
badges, tags, schools and prior employers), cleans them on Spark, publishes them as JSON topics
(Kafka or plain files), reads the topics back as typed tables or streams, and answers questions
about which companies succeed and what they have in common.

Layout:

- ``catalog``: the eight dataset definitions and their topics.
- ``functions``: column expressions (missing-value tokens, whitespace, normal forms).
- ``sources``: schema-bound table reads and the CSV dialect reader.
- ``operators``: cleaning, JSON encode/decode and general table operators.
- ``streaming``: topic transports, sinks and the drain helper.
- ``plans``: the end-to-end jobs, one function per query.
"""

__all__ = ["catalog", "functions", "sources", "operators", "streaming", "plans"]
