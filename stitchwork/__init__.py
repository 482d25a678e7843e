"""Piece-rate garment factory analytics on Spark.

Payroll balances, batch costing, production flow, role-scoped reports, data-quality audits and
bulk application of the gateway's write calls, all expressed as DataFrame / SQL / Structured
Streaming jobs over the factory's Parquet tables.
"""

__version__ = "0.1.0"
