"""strata: layered validation and reporting jobs for raw hiring records on Spark.

Raw CSV deliveries land as text tables (bronze), are validated into typed
tables and reject logs (silver, logs), summarised into reports (gold), backed
up to Avro and published over JDBC.  Every step is a DataFrame function, so
Catalyst plans each job as a whole.
"""

__version__ = "0.1.0"
