"""Move tables between Spark and SQL databases and keep them up to date, as Spark jobs.

Subpackages:

- ``operators``: preparing rows (``prepare``) and keyed changes as joins (``changes``)
- ``sources``: JDBC and DB-API readers
- ``sinks``: JDBC writes and staged changes, the monthly column store, per-row statements
- ``functions``: SQL literals, store types, UTC time helpers
- ``plans``: the retail jobs over a folder of feeds
- ``streaming``: continuous loads and keyed change streams
"""

__version__ = "0.1.0"
