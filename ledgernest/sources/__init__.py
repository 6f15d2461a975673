"""Sources: feed tables, headered CSV, landed CSV lines and catalog tables."""

from ledgernest.sources.catalog import read_catalog_feeds, register_feeds
from ledgernest.sources.feeds import (
    conform_feed,
    load_csv,
    read_csv_feeds,
    read_feed,
    read_feeds,
)
from ledgernest.sources.landing import LandingStore

__all__ = [
    "LandingStore",
    "conform_feed",
    "load_csv",
    "read_catalog_feeds",
    "read_csv_feeds",
    "read_feed",
    "read_feeds",
    "register_feeds",
]
