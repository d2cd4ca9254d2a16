import html
from datetime import date, time
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql.functions import col

from pipewatch.functions import links, text, times
from pipewatch.settings import Deadline
from tests.support import to_records, create_df, utc


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression and maps each input to its result."""

    def apply(expression, values) -> dict:
        df = create_df(spark, [{"value": value} for value in values])
        results = to_records(
            df.select("value", expression(col("value")).alias("result"))
        )
        return {row["value"]: row["result"] for row in results}

    return apply


def test_cutoff_is_exclusive_follows_dst_and_resets_at_midnight(evaluate):
    expected = {
        utc("2024-01-15 10:00"): False,
        utc("2024-01-15 10:00:00.000001"): True,
        utc("2024-01-15 23:59"): True,
        utc("2024-07-01 09:00"): False,
        utc("2024-07-01 09:30"): True,
        utc("2024-07-01 23:30"): False,
        utc("1960-01-15 10:01"): True,
    }
    assert evaluate(times.past_local_cutoff, expected) == expected


def test_cutoff_and_timezone_are_configurable(evaluate):
    tokyo_deadline = Deadline(time(6, 30), "Asia/Tokyo")
    expected = {utc("2024-01-15 21:30"): False, utc("2024-01-15 21:31"): True}
    assert (
        evaluate(lambda ts: times.past_local_cutoff(ts, tokyo_deadline), expected)
        == expected
    )


def test_deadline_follows_dst_transitions(evaluate):
    expected = {
        date(2024, 3, 30): utc("2024-03-30 10:00"),
        date(2024, 3, 31): utc("2024-03-31 09:00"),
        date(2024, 10, 27): utc("2024-10-27 10:00"),
    }
    assert evaluate(times.deadline_on, expected) == expected


def test_duration_truncates_toward_zero_and_elapsed_time_keeps_fractions(evaluate):
    start, later, earlier = (
        utc(f"2024-01-01 {t}") for t in ("09:00:50", "09:02:20", "08:59:20")
    )
    end_times = [later, earlier, None]
    truncated = evaluate(lambda end: times.duration_minutes(start, end), end_times)
    exact = evaluate(lambda end: times.elapsed_minutes(start, end), end_times)
    assert truncated == {later: 1.0, earlier: -1.0, None: None}
    assert exact == {later: 1.5, earlier: -1.5, None: None}


def test_parse_iso_time_handles_valid_and_invalid_inputs(evaluate):
    # This wall-clock time falls in a DST gap in the session time zone.
    timestamp = utc("2024-03-10 02:30")
    valid_inputs = ["2024-03-10T02:30:00", "2024-03-10 02:30", "2024-03-10T02:30Z"]
    valid_inputs += [
        f"2024-03-10T03:30:00.0{offset}" for offset in ("+01:00", "+0100", "+01")
    ]
    invalid_inputs = [
        None,
        "",
        "None",
        "2024",
        "02:30",
        "epoch",
        "2024-02-30T00:00:00Z",
    ]
    expected = dict.fromkeys(valid_inputs, timestamp) | dict.fromkeys(invalid_inputs)
    expected["2024-03-10"] = utc("2024-03-10 00:00")
    expected["2024-03-10T02:30:00.123456789Z"] = utc("2024-03-10 02:30:00.123456")
    assert evaluate(times.parse_iso_time, expected) == expected


def test_log_url_query_parameters_round_trip(evaluate):
    ids = ["plain", "a b+c", "x&task_id=y#z", "100%", "日次~*"]
    execution_date = utc("2024-04-01 06:00:00.5")
    urls = evaluate(
        lambda name: links.log_url("https://flow.example/", name, name, execution_date),
        ids,
    )
    for name, url in urls.items():
        assert url.startswith("https://flow.example/log?")
        assert parse_qs(urlsplit(url).query) == {
            "dag_id": [name],
            "task_id": [name],
            "execution_date": ["2024-04-01T06:00:00.500000+00:00"],
            "format": ["file"],
        }


def test_log_url_requires_base_url():
    with pytest.raises(ValueError, match="base URL"):
        links.log_url("")


def test_relative_log_paths(evaluate):
    expected = {"/l//a/l/b.log": "a/b.log", "//L/c": "L/c", "//ll/d": "l/d"}
    assert (
        evaluate(lambda path: links.log_relative_path(path, "/l"), expected) == expected
    )


def test_escape_html_matches_stdlib(evaluate):
    for raw, escaped in evaluate(
        text.escape_html, ["<b>&amp;</b>", "'\"\r\nü", ""]
    ).items():
        assert escaped == html.escape(raw, quote=False)


def test_extracts_error_message_from_long_stack_trace(evaluate):
    long_trace = "  frame\r\n" * 50_000 + " \tError: 7 \r\n \t\r\n"
    expected = {long_trace: "Error: 7", "only": "only", "": "", " \n\t": ""}
    assert evaluate(text.error_message, expected) == expected


def test_masking_pairs_backticks_left_to_right(evaluate):
    expected = {"`a1`.`b` 12 `c 3": "?.? # `c #", "x٣": "x٣"}
    assert evaluate(text.mask_particulars, expected) == expected


def test_extracts_distinct_table_references(evaluate):
    results = evaluate(
        text.named_tables, ["`a`.`b.c` & `a`.`b.c`", "`x`.`y`.`z`", "``.`b` `c` .`d`"]
    )
    assert [
        [tuple(table.values()) for table in tables] for tables in results.values()
    ] == [
        [("a", "b.c")],
        [("x", "y"), ("y", "z")],
        [],
    ]
