import pyarrow.parquet as pq

from pipewatch.llm import __main__ as command_line
from pipewatch.llm.queries import get_reference_sql
from tests.support import assert_same_rows, run_sql


def test_report_is_written_before_scratch_cleanup(spark, corpus, tmp_path, monkeypatch):
    output_path = tmp_path / "copies"
    tables_at_cleanup = []
    monkeypatch.setattr(command_line, "build_session", lambda name, settings: spark)
    monkeypatch.setattr(
        command_line,
        "clear_scratch",
        lambda _: tables_at_cleanup.append(pq.read_table(output_path)),
    )
    command_line.main(["exact_dedup", corpus, "--output", str(output_path)])
    assert_same_rows(
        *tables_at_cleanup, run_sql(corpus, get_reference_sql("exact_dedup"))
    )
