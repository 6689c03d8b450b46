"""Alerts on finished windows do not depend on how the stream is cut."""

import pytest

from keelson.jobs import stream
from tests.reference import assert_matches


@pytest.mark.parametrize("slices", [2, 12])
def test_alerts_are_the_same_however_the_stream_is_cut(spark, data_root, slices):
    root = f"{data_root}/sf0.001"
    assert_matches(stream.final_window_alerts_job(spark, root, slices=slices), root, stream.FINAL_WINDOW_ALERTS_SQL)


def test_odd_messages(spark, odd):
    assert_matches(stream.final_window_alerts_job(spark, odd), odd, stream.FINAL_WINDOW_ALERTS_SQL)
