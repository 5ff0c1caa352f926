"""rowtide: change-data-capture replication and change-log analytics on Spark.

The library moves row changes of operational tables into an analytical
warehouse and answers questions about the change log itself.  Everything is
expressed with the DataFrame and Structured Streaming APIs so that Catalyst
plans the work and it scales with the cluster:

* ``rowtide.spec``       table descriptions (columns, wire encodings, keys)
* ``rowtide.functions``  JSON decoding/encoding and typed column conversions
* ``rowtide.sources``    log records (Kafka or landed files), tables, warehouse
* ``rowtide.operators``  capture, shaping, de-duplication, state replay,
                         log health, quality and metrics operators
* ``rowtide.sinks``      sorted Parquet warehouse tables and JDBC tables
* ``rowtide.streaming``  micro-batch replication, upserts and monitors
* ``rowtide.plans``      ready-made jobs over a folder of tables
"""

__version__ = "0.1.0"
