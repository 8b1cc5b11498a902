"""DataFrame operators, grouped by domain.

- ``catalog``: bucket listings, the file inventory, prefix listing and search.
- ``events``: storage and blob event envelopes, rules, routing and enrichment.
- ``keyed``: keyed tables: upserts, snapshots, change feeds, mutations, lookups.
- ``messages``: queue message normalisation and fan-out projections.
- ``requests``: request validation and the right-triangle calculator.
- ``monitoring``: access and function logs, metrics and alarms.
- ``files``: landed files: selection, previews, archives, CSV and workbooks.
"""
