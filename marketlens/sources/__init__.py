"""Table schemas, loading and cleaning of the marketplace tables."""

from marketlens.sources.tables import (
    FEED_KEYS,
    SCHEMAS,
    Marketplace,
    marketplace,
    read_table,
)
from marketlens.sources.workspace import run_folder, shared_folder

__all__ = [
    "FEED_KEYS",
    "SCHEMAS",
    "Marketplace",
    "marketplace",
    "read_table",
    "run_folder",
    "shared_folder",
]
