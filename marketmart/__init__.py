"""marketmart: a market-data warehouse built from Spark DataFrame operators.

Landed roster pages, fund holdings files, daily price documents and bars and
macro indicator observations become checked raw tables, a star schema (three
dimensions, two facts) and three analytic marts: performance, risk and macro
correlation.  Every operator is a plain ``DataFrame -> DataFrame`` function
built from Spark's own column expressions, so Catalyst plans, prunes and
pushes down across the whole chain.
"""

from marketmart.settings import Settings

__all__ = ["Settings"]
