import pytest

from spend_ledger.session import Scratch


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir
