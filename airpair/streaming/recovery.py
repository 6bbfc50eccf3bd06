"""Run the job over a landed table with a failure in the middle, then resume from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import StreamingQueryException

from airpair.config import Profile
from airpair.streaming.etl import InjectedFailure, read_output, start_etl
from airpair.streaming.replay import Replay
from airpair.streaming.scratch import run_folder


def run_with_restart(spark: SparkSession, messages: DataFrame, profile: Profile = Profile(), ranges: int = 4,
                     fail_at: int = 2) -> DataFrame:
    """Replay ``messages`` as a stream, fail after writing micro-batch ``fail_at``, restart, and read the output.

    The failure lands between a batch's write and its commit, so the restart
    replays that batch over its existing folders; the result must equal one
    uninterrupted run.
    """
    root = run_folder(spark, "restart")
    replay = Replay(messages, f"{root}/ranges", ranges).stage()
    output, checkpoint = f"{root}/output", f"{root}/checkpoint"
    first = start_etl(replay.stream(), output, checkpoint, profile, available_now=True, read=replay.envelopes,
                      fail_after=lambda epoch: epoch == fail_at)
    try:
        first.awaitTermination()
    except StreamingQueryException as stopped:
        if InjectedFailure.__name__ not in str(stopped):
            raise
    second = start_etl(replay.stream(), output, checkpoint, profile, available_now=True, read=replay.envelopes)
    second.awaitTermination()
    return read_output(spark, output, profile)
