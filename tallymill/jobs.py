"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallymill import plans, streaming
from tallymill.plans.payments.sheets import load_transfer_sheets
from tallymill.plans.photos.age import (
    estimate_ages_from_photos,
    pair_photos_with_labels,
)
from tallymill.plans.realty.exports import load_listing_export


def job_packages() -> list[ModuleType]:
    """Return the domain packages under ``plans``, plus the streaming package."""
    subpackages = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    return [
        *(importlib.import_module(subpackage.name) for subpackage in subpackages),
        streaming,
    ]


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that read the source tables, as listed in each package's ``__all__``."""
    return {
        name: getattr(package, name)
        for package in job_packages()
        for name in package.__all__
    }


def file_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that read exported files or photos instead of the source tables."""
    jobs = (
        load_transfer_sheets,
        load_listing_export,
        pair_photos_with_labels,
        estimate_ages_from_photos,
    )
    return {job.__name__: job for job in jobs}
