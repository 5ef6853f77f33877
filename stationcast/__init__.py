"""Station-availability ingestion, analytics and next-hour forecasting on Apache Spark."""

from stationcast.config import Periods
from stationcast.session import build_session
from stationcast.sources.store import Store

__all__ = ["Periods", "Store", "build_session"]
