"""vesta: retail, payments and credit data work expressed as Spark DataFrame jobs.

The package is organised by layer of concern:

* ``vesta.sources``   reading the landed tables, file formats, partitions, sinks.
* ``vesta.functions`` column expressions (text, numbers, dates, money, hashing).
* ``vesta.operators`` reusable DataFrame operators (dedup, quality checks,
  distributed ordered statistics, encoders, model evaluation).
* ``vesta.plans``     the business jobs: lake marts, change capture, medallion
  sales, daily transactions, REST ingestion, web orders, NPS and credit.
* ``vesta.streaming`` the transaction topic: decoding, dead letters, dedup,
  enrichment, windows, lateness and the restartable stream job.
"""

__version__ = "0.1.0"
