"""Load, validate and analyse immune-cell counts from clinical studies with Spark."""

from cellcohort.model import POPULATIONS, Cohort
from cellcohort.runtime import create_session
from cellcohort.sources.store import MissingTableError, Store

__all__ = ["POPULATIONS", "Cohort", "MissingTableError", "Store", "create_session"]
