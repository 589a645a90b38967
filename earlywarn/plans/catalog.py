"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from earlywarn.plans.evaluation import jobs as evaluation
from earlywarn.plans.features import jobs as features
from earlywarn.plans.ingest import jobs as ingest
from earlywarn.plans.monitoring import jobs as monitoring
from earlywarn.plans.scoring import jobs as scoring
from earlywarn.plans.training import jobs as training

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (ingest, features, training, scoring, evaluation, monitoring)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
