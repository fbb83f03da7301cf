"""Quarterly staffing statistics on Spark: load releases, keep every vintage, publish reports."""

__version__ = "0.1.0"
