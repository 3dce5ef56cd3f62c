"""Longitudinal analysis of custody histories on Apache Spark.

``Study`` exposes the tables, ``sojourn.plans.jobs`` publishes them, and ``sojourn.queries``
provides one function per result, computed from a directory of extracts. The underlying operators
and estimators work on any keyed history table.
"""

from sojourn.plans.study import Study
from sojourn.settings import Settings
from sojourn.sources.extracts import Extracts

__all__ = ["Extracts", "Settings", "Study"]
