"""Venue market analytics on Spark.

Every operator answers for all venues, customers or sites in one Spark plan:
scalar arguments of a per-request service become grouping columns or probe
tables, ``LIMIT k`` becomes a per-key rank, and the wall clock becomes an
explicit ``as_of`` argument so results are repeatable.
"""

__version__ = "0.1.0"
