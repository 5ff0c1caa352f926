"""DataFrame operators over change records, events and row tables.

Three frame shapes flow between them:

* records: ``key, value, topic, partition, offset, timestamp, timestampType``
* events:  ``db, tbl, before, after, op, ts_ms`` (plus source position when decoded)
* rows:    the table's own columns
"""
