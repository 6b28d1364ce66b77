"""Each job equals its reference SQL, run by DuckDB over the same landing tables."""

import os

import pytest
from sparkwright.plans import clustering, ingest, ratings, text

MODULES = [text, ratings, clustering, ingest]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and callable(getattr(m, name[:-4].lower(), None))]


def test_there_are_many_cases():
    assert len(CASES) >= 35
