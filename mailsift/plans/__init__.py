"""Rules, end-to-end jobs and the catalogue of named queries.

* ``rules``         - the ``Rule`` settings block of a job.
* ``jobs``          - gate, select, batch, resolve and apply as one plan.
* ``rulebook``      - saved rules from a table, evaluated in one pass.
* ``filing``        - users' own rules, joined as a table and followed to the end.
* ``versions``      - versions of the messages table that share unchanged data.
* ``catalog``       - ready-made queries that read a folder of tables.
* ``reference_sql`` - plain SQL statements of the same results, for tests.
"""
