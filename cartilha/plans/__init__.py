"""Batch jobs, with one package per layer or subject area.

Each module contains plain DataFrame transforms and the jobs that apply them. Every job takes a
Spark session, the raw data directory and an optional data lake directory, and returns a
DataFrame. See `cartilha.sources.lake.Lake` for how the two directories are used.
"""
