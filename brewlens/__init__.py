"""brewlens: sales analytics of a drinks chain's point-of-sale export on Spark.

Subpackages: ``sources`` (raw exports, validated ingest, the sales table),
``functions`` (Column-level helpers), ``operators`` (the analyses, each a
DataFrame -> DataFrame function), ``plans`` (jobs over a data folder) and
``streaming`` (incremental load and running totals from the export feed).
"""
