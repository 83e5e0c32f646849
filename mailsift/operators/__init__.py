"""DataFrame-to-DataFrame building blocks.

* ``selection``  - folder scope, sender and subject rules, custom predicates.
* ``duplicates`` - redundant copies: groups, keepers, surplus copies.
* ``ordering``   - per-store positions without a single-partition window.
* ``batches``    - fixed-size batches, manifests and dry-run previews.
* ``actions``    - folder resolution and applying moves to a snapshot.
* ``contacts``   - who a user writes with, and where senders' mail is filed.
* ``reports``    - per-store counts with zero rows, gates, progress, top-k.
* ``quality``    - table checks: dangling references, ambiguous folders.
"""
