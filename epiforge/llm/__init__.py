"""Operators that turn raw text into training data: filtering, deduplication, mixing, sharding and packing.

Each module holds one operator over DataFrames; ``queries`` holds the jobs
that apply them to the landed tables.
"""
