"""Ingest, archive and analyse solar micro-inverter telemetry on Apache Spark."""

__version__ = "0.1.0"
