"""Small corpora that the tests build."""

from __future__ import annotations

import pytest
from corpora import prose, table


@pytest.fixture(scope="session")
def odd_rows():
    """Null ids and texts, empty and blank texts, a repeated row, a shared id, odd white space, one very long text."""
    return [
        (1, prose(1, 60)), (1, prose(1, 60)), (2, None), (3, ""), (4, " \t\n"), (5, prose(5, 60)), (5, prose(6, 60)),
        (None, prose(7, 40)), (None, None), (8, "  é 😀   a\n\n b \t"), (9, prose(9, 30_000)), (10, "word"),
    ]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return table(spark, odd_rows)


@pytest.fixture(scope="session")
def empty(spark):
    return table(spark, [])


@pytest.fixture(scope="session")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")
