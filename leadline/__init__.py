"""Sales-funnel, team, tracking-coverage and ad analytics for clinic groups, on Spark."""

from leadline.periods import Period
from leadline.session import build_session
from leadline.settings import Settings
from leadline.sources.tables import Tables

__all__ = ["Period", "Settings", "Tables", "build_session"]
