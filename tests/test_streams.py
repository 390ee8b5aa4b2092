"""Streaming results match the batch SQL regardless of micro-batching, arrival order and crashes."""

import pytest
from pyspark.errors import StreamingQueryException
from plumecast.schema import (
    FEATURE_SCHEMA,
    FORECAST_RUN_SCHEMA,
    PAYLOAD_SCHEMA,
)
from plumecast.streaming.feed_health import FeedHealthStream
from tests.builders import (
    hour,
    write_landing_file,
    make_payload,
    collect_sorted,
)


@pytest.fixture
def survive(crash):
    """Return a helper that crashes a stream before or after its output commit, then resumes it."""

    def crash_and_resume(stream, source, after_commit):
        crash(stream.output.path, after_commit)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            stream.catch_up(source)
        return stream.catch_up(source)

    return crash_and_resume


def test_feed_health_counts_polls_despite_clock_skew_and_late_data(spark, tmp_path):
    stream = FeedHealthStream(spark, str(tmp_path / "stream"))
    for first_id, count, fetched_s in [
        (0, 1, hour(2_400)),
        (10, 10, hour(0)),
        (20, 3, hour(-168)),
    ]:
        empty_polls = [
            make_payload(first_id + n, None, fetched_s=fetched_s + n)
            for n in range(count)
        ]
        hourly_df = stream.catch_up(
            write_landing_file(tmp_path / "polls", empty_polls * 2).stream(spark)
        )
    assert [row["empty_polls"] for row in collect_sorted(hourly_df, "hour_start")] == [
        3,
        10,
        1,
    ]
