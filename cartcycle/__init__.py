"""Retail customer analytics on Spark.

Invoice lines arrive from a transaction file or a topic, land in a raw table,
are cleaned, and are rolled up into one feature row per customer (the customer
mart). The mart is audited, a gradient-boosted model of each customer's
purchase cycle is trained on it, and scoring requests are answered with the
days left before the customer is expected to buy again.

Subpackages:

* ``functions``  column expressions (customer keys, UTC time parts, event codecs, status texts)
* ``operators``  DataFrame -> DataFrame steps (cleaning, features, audit, modelling, scoring)
* ``sources``    readers and writers (CSV, Parquet, JDBC, topics, serving store)
* ``streaming``  Structured Streaming ingest of the invoice topic
* ``plans``      the named end-to-end jobs, each taking a session and a folder of tables
"""

__version__ = "0.1.0"
