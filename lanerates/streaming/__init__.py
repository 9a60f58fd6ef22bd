"""Structured Streaming jobs over arriving bid rows."""
from lanerates.streaming.replacing import compact_bids, read_bids_now, replace_resent

__all__ = [
    "compact_bids",
    "read_bids_now",
    "replace_resent",
]
