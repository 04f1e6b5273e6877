"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from courtside.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def normalise(value, digits: int = 9):
    """A hashable, order-free form of a cell for comparing result sets."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, Decimal):
        return normalise(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if hasattr(value, "tolist"):
        return normalise(value.tolist(), digits)
    return value


def as_multiset(rows, digits: int = 9) -> list:
    return sorted((tuple(normalise(v, digits) for v in r) for r in rows), key=repr)
