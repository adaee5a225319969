"""A PySpark warehouse for clinical encounters and claims.

Dated CSV batches are ingested, stored raw (bronze), cleaned (silver) and modelled as a star schema (gold).
Reports, audits, analytics, models and streaming jobs build on those tables.
"""

__version__ = "0.2.0"
