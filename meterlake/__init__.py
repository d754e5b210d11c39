"""Sub-meter telemetry and six-period tariff billing on Spark."""

from meterlake.session import build_session
from meterlake.sources.store import Store

__all__ = ["Store", "build_session"]
