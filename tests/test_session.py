"""Settings and helpers that all jobs share."""

import threading

import pytest

from landfall.session import at_once


def test_sources_run_at_the_same_time_and_keep_their_order(spark):
    both = threading.Barrier(2, timeout=60)

    def job(source):
        both.wait()
        return source, spark.range(len(source)).count()

    assert at_once(spark, job, ["one", "three"]) == [("one", 3), ("three", 5)]


def test_an_error_of_one_source_is_raised_after_the_others_ended(spark):
    done = []

    def job(source):
        if source == "bad":
            raise ValueError(source)
        done.append(spark.range(source).count())

    with pytest.raises(ValueError, match="bad"):
        at_once(spark, job, ["bad", 2, 3])
    assert sorted(done) == [2, 3]
