"""Sales-lead qualification, CRM export and campaign reporting on Apache Spark.

``functions`` provides column expressions, ``operators`` transforms DataFrames, ``sources`` handles
I/O, and ``plans`` and ``streaming`` compose these into batch and streaming jobs.
"""

__version__ = "0.1.0"
