"""Tests for alert content, recipients, IDs and the outbox."""

import pytest

from pipewatch import schemas
from pipewatch.operators.alerts import build_alerts, render_alerts
from pipewatch.settings import EmailConfig
from pipewatch.storage.outbox import Outbox
from tests.support import frame, to_records, utc, to_sorted_tuples

NOW = utc("2024-01-15 10:30")
LATER = utc("2024-01-16 10:30")
RUN = dict(dag_id="a&b", run_id="r")
TASK = RUN | dict(task_id="<load>")
FINDINGS = [
    RUN | dict(alert_type="deadline", observed=2.0, detail="10:00 Europe/London"),
    TASK | dict(alert_type="start_gap", previous_task_id="<extract>", threshold=5.0),
    RUN | dict(alert_type="runtime", threshold=60.0),
    TASK
    | dict(alert_type="retries_exhausted", detail="https://flow.example/log?a=1&b=2"),
    TASK | dict(alert_type="job_failure", detail='in <module>\r\n"x" & y\n'),
    RUN | dict(alert_type="custom", detail="1 < 2"),
]


@pytest.fixture(scope="module")
def findings(spark):
    return frame(spark, schemas.FINDINGS, *FINDINGS)


@pytest.fixture(scope="module")
def messages(findings) -> dict[str, dict]:
    rendered_df = render_alerts(
        findings, None, EmailConfig("[tag] ", ("x@ops.example",))
    )
    return {row["alert_type"]: row for row in to_records(rendered_df)}


@pytest.mark.parametrize(
    ("alert_type", "in_subject", "in_body"),
    [
        ("deadline", ["a&b"], ["a&amp;b", "10:00", "London"]),
        ("start_gap", ["<load>"], ["&lt;load&gt;", "&lt;extract&gt;", " 5 minutes"]),
        ("runtime", ["a&b"], [" 60 minutes"]),
        (
            "retries_exhausted",
            ["a&b", "<load>"],
            ['"https://flow.example/log?a=1&amp;b=2"'],
        ),
        ("job_failure", [], ['<pre>in &lt;module&gt;\r\n"x" &amp; y\n</pre>']),
        ("custom", ["custom", "a&b"], ["1 &lt; 2"]),
    ],
)
def test_message_contains_alert_details(messages, alert_type, in_subject, in_body):
    message = messages[alert_type]
    assert message["subject"].startswith("[tag] ")
    assert message["recipients"] == ["x@ops.example"]
    assert all(substring in message["subject"] for substring in in_subject)
    assert all(substring in message["html_content"] for substring in in_body)


def test_alert_ids_are_stable_and_avoid_key_concatenation_collisions(spark):
    keys = [
        ("a", "b_c", None),
        ("a_b", "c", None),
        ("a", "b_c", ""),
        ("a", None, "b_c"),
    ]
    rows = [
        dict(alert_type="runtime", dag_id=d, run_id=r, task_id=t) for d, r, t in keys
    ]
    findings_df = frame(spark, schemas.FINDINGS, *rows)
    ids = to_sorted_tuples(build_alerts(findings_df, NOW), "alert_id")
    assert len(set(ids)) == len(keys)
    assert to_sorted_tuples(build_alerts(findings_df, LATER), "alert_id") == ids


def test_post_does_not_deduplicate_by_default(spark, findings, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    counts = [outbox.post(findings, None, NOW).count() for _ in range(2)]
    assert counts == [len(FINDINGS)] * 2
    assert outbox.table.read().count() == 2 * len(FINDINGS)


def test_post_once_inserts_only_new_alerts_and_preserves_existing(
    spark, findings, tmp_path
):
    outbox = Outbox(spark, str(tmp_path))
    outbox.post(findings.filter("alert_type <> 'runtime'"), None, NOW, once=True)
    assert to_sorted_tuples(
        outbox.post(findings, None, LATER, once=True), "alert_type"
    ) == [("runtime",)]
    stored_alerts = to_sorted_tuples(
        outbox.of_types("runtime", "deadline"), "alert_type", "raised_at"
    )
    assert stored_alerts == [("deadline", NOW), ("runtime", LATER)]
