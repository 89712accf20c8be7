"""Doorstep: a parcel-delivery data warehouse built on Apache Spark."""

__version__ = "0.1.0"
