"""sessionflow: late-arriving product-usage events turned into user sessions on Spark.

The package loads dated delivery batches into a bronze table with lineage,
keeps the distinct user actions in silver, and labels every action in gold
with a session id ``user#product#start`` where a session ends after more than
300 seconds of inactivity. Late deliveries relabel the events whose session
they change. Audits, delivery checks and session analytics run as Spark jobs
over the same tables.
"""

__version__ = "0.1.0"
