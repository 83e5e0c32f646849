"""mailsift: mail-index cleanup as Spark DataFrame jobs.

The package works on metadata tables exported from many users' local mail
indexes at once (messages, folders, sender addresses, subjects and changes
waiting to sync).  It finds redundant copies of the same email, selects
messages by folder, sender and subject rules, routes them to the trash or to
another folder, and reports on all of it.  A "move" never touches a mail
client: it yields an auditable action table and a new snapshot of the
messages table.

Sub-packages:

* ``functions``  - column helpers (mail-client LIKE semantics, address domains,
  URL decoding).
* ``sources``    - declared schemas, table loading and checking, index-file
  ingestion and snapshot publishing.
* ``operators``  - DataFrame-to-DataFrame building blocks: selection,
  duplicate detection, batching, move resolution and reports.
* ``plans``      - rules and end-to-end jobs built from the operators, plus the
  catalogue of named queries that read a folder of tables.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
