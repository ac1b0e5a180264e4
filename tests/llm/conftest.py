"""Shared settings for the corpus operator tests."""

import pytest

from tallyline.llm import (
    indexes,
    jaccard_join,
    neighbours,
    pieces,
    recurrence,
    substring_dedup,
)
from tallyline.stats import joins

# These low thresholds let a few dozen rows exercise the code paths for large or skewed data.
TINY_LIMITS = (
    (joins, "ROWS_PER_PART", 10),
    (joins, "MAX_BROADCAST_ROWS", 0),
    (indexes, "SHARD_BYTES", 1500),
    (recurrence, "HOT_IN_A_LOAD", 3),
    (recurrence, "CROWDED", 5),
    (recurrence, "BUCKET_BYTES", 4000),
    (pieces, "MAX_PIECES_PER_KEY", 2),
    (pieces, "WINDOWS_PER_STEP", 97),
    (substring_dedup, "SHARD_BYTES", 2000),
    (substring_dedup, "MAX_LETTERS", 1000),
    (jaccard_join, "CELL_WEIGHT", 10_000),
    (neighbours, "BLOCK_VALUES", 200),
    (neighbours, "MERGE_WIDTH", 3),
)


@pytest.fixture(params=["usual limits", "tiny limits"])
def any_limits(request, monkeypatch):
    for module, name, value in TINY_LIMITS if request.param == "tiny limits" else ():
        monkeypatch.setattr(module, name, value)
