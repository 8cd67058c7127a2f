"""Spark analytics for a collateralized lending market.

``lendscope.jobs`` and ``lendscope.streaming`` contain the runnable jobs. ``Market`` loads the input
tables for ad-hoc work with the DataFrame transformations in ``lendscope.plans``.
"""

from lendscope.errors import DataQualityError, MissingColumnsError
from lendscope.market import Market
from lendscope.period import Period
from lendscope.session import build_session

__all__ = [
    "DataQualityError",
    "Market",
    "MissingColumnsError",
    "Period",
    "build_session",
]
