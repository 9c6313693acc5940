"""Helpers for running streaming queries to completion with a simulated crash and restart."""

import pytest
from pyspark.errors import StreamingQueryException

from wakeline.streaming.runs import StreamRun, supervised


class CrashingRun(StreamRun):
    """A run that fails after writing a micro-batch but before committing it, forcing a replay on restart."""

    def for_each_batch(self, stream_df, name, handler):
        def handle_and_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise RuntimeError("power cut")

        return super().for_each_batch(stream_df, name, handle_and_crash)


def drain(start_query, run):
    with supervised(run) as queries:
        queries.append(start_query(run))


def replay_with_crash(replay, start_query):
    for delivery_index in replay.deliveries():
        if delivery_index == 1:
            with pytest.raises(StreamingQueryException, match="power cut"):
                drain(start_query, CrashingRun(**vars(replay.run)))
        drain(start_query, replay.run)
