"""Load flat tables of wildlife observations into a relational store with surrogate keys, using PySpark."""

__version__ = "0.1.0"
