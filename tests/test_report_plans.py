"""What reports send between tasks, read from their plans."""

import re

from landfall.plans import reports


def test_required_fields_are_counted_without_sending_the_lines(spark, sf001, capsys):
    reports.check_required_fields(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" in plan
    assert not re.search(r"Exchange\nInput \[\d+\]: \[[^\]]*\bfields#", plan)


def test_sliding_windows_copy_no_message_for_each_window(spark, sf001, capsys):
    reports.sliding_hour_message_counts(spark, sf001).explain("formatted")
    assert "Expand" not in capsys.readouterr().out
