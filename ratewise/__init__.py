"""Rating analytics and recommendation models on Spark.

The top-level API covers the core workflow: read, split, fit, tune and score. See ``ratewise.operators`` for
the other building blocks, and ``ratewise.plans`` and ``ratewise.streaming`` for end-to-end jobs.
"""

from ratewise.functions.ratings import is_usable
from ratewise.functions.statistics import rmse
from ratewise.operators.effects import (
    GENRES,
    ITEM,
    USER,
    EffectModel,
    Term,
    fit_effects,
)
from ratewise.operators.recommendation import recommend
from ratewise.operators.splitting import Draw, hold_out, split_ratings
from ratewise.operators.sweep import penalty_curves, shared_penalties
from ratewise.runtime import scratch_scope
from ratewise.session import get_session
from ratewise.sources.catalog import Catalog
from ratewise.sources.output import Output

__all__ = [
    "GENRES",
    "ITEM",
    "USER",
    "Catalog",
    "Draw",
    "EffectModel",
    "Output",
    "Term",
    "fit_effects",
    "get_session",
    "hold_out",
    "is_usable",
    "penalty_curves",
    "recommend",
    "rmse",
    "scratch_scope",
    "shared_penalties",
    "split_ratings",
]
