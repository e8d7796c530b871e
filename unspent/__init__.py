"""Breakage analytics for prepaid lesson plans, on Spark.

A student buys a plan of hours that lasts one cycle. Booked hours earn a commission; hours still
unbooked when the cycle ends are *breakage* and are recognised in full as revenue.
"""

from unspent.models.graph import Models
from unspent.settings import Settings
from unspent.sources.warehouse import Warehouse

__all__ = ["Models", "Settings", "Warehouse"]
