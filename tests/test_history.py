"""The catalog and customer data of earlier moments."""

import os

import pytest

from tests.oracle import assert_same
from tripwise import jobs
from tripwise.operators import history

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_searches_are_replayed_with_the_state_of_their_time(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.replay_searches(spark, path), path, history.REPLAY_SEARCHES_SQL)
