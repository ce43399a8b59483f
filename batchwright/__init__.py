"""batchwright: CRM outreach batch preparation on Spark.

Subpackages: ``sources`` (table schemas, JDBC landing, workbooks), ``functions``
(column expressions), ``operators`` (DataFrame building blocks), ``plans`` (jobs
taking a session and a table folder), ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
