"""Repeatable imports of wildlife sightings into a shared, standardised set of tables, on Spark."""

from wildledger.config import Corrections, ImportConfig, Publication, SensitiveList
from wildledger.plans.importing import import_dataset, resume_import
from wildledger.plans.loading import LoadReport, load_observations
from wildledger.plans.maintenance import withdraw_dataset
from wildledger.plans.staging import FaultySightings, stage_sources
from wildledger.session import build_session
from wildledger.sources.warehouse import Warehouse

__all__ = [
    "Corrections",
    "FaultySightings",
    "ImportConfig",
    "LoadReport",
    "Publication",
    "SensitiveList",
    "Warehouse",
    "build_session",
    "import_dataset",
    "load_observations",
    "resume_import",
    "stage_sources",
    "withdraw_dataset",
]
