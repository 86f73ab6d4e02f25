"""stratum: incremental, layered analytics on Apache Spark.

Raw delivery logs are refined into bronze (append-only copies), silver (current
row per key), gold (a star schema of dimensions and a booking fact) and a wide
reporting mart, with type-2 history, CSV landing-file ingestion (batch and
streaming) and declarative data-quality gates.  Every operator is a plain
DataFrame or Column function so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
