"""Billing, availability, receivables and front-desk processing for a hotel chain, on Spark."""

from innledger.jobs.desk import run_job
from innledger.session import build_session
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.versions import Store, Version, open_tables

__all__ = [
    "Changes",
    "Hotel",
    "Store",
    "Version",
    "build_session",
    "open_tables",
    "run_job",
]
