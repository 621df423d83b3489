"""Test that the library preserves the state of the caller's SparkSession."""

from contextlib import ExitStack

import pytest

from ourives.session import concurrently, defaults

CHOSEN = "spark.sql.files.maxPartitionBytes"
OPEN = "spark.sql.files.maxRecordsPerFile"


def test_defaults_preserve_user_config_and_apply_until_last_context_exits(spark):
    session = spark.newSession()
    session.conf.set(CHOSEN, "1000")
    first_stack = ExitStack()
    second_stack = ExitStack()
    for stack in (first_stack, second_stack):
        stack.enter_context(defaults(session, {CHOSEN: "5", OPEN: "5"}))

    first_stack.close()
    assert (session.conf.get(CHOSEN), session.conf.get(OPEN, None)) == ("1000", "5")
    second_stack.close()
    assert (session.conf.get(CHOSEN), session.conf.get(OPEN, None)) == ("1000", None)


def test_concurrently_raises_after_remaining_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
