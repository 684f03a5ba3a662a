"""Fixtures for the corpus operators."""

import pytest

from downrange.llm.frames import BROADCAST_BYTES_SETTING


@pytest.fixture(params=["broadcast", "shuffle"])
def any_join(request, settings):
    """Run a test with both broadcast and shuffle joins for lookup tables."""
    if request.param == "shuffle":
        request.getfixturevalue("as_if_huge")
        settings({BROADCAST_BYTES_SETTING: 0})


@pytest.fixture(scope="session")
def sample(sample_data):
    return str(sample_data / "sf0.01")
