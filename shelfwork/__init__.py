"""Spark jobs for a library network's catalogue and circulation data."""

from shelfwork.clock import Clock
from shelfwork.run import Run
from shelfwork.session import build_session
from shelfwork.sources.tables import Tables

__all__ = ["Clock", "Run", "Tables", "build_session"]
