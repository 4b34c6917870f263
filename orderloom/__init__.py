"""Orderloom turns dirty, multi-currency order lines into reliable EUR revenue tables on Apache Spark."""

__version__ = "0.1.0"
