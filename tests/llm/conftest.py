import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_edge_case_rows


@pytest.fixture(scope="session")
def corpus(samples, tmp_path_factory) -> str:
    """Copy the sample corpus, add edge-case documents, pages and labels, and return its path."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = [text for _, text in make_edge_case_rows() if len(text or "") < 1_000]
    urls = [
        None,
        "",
        "no scheme",
        "HTTP://A.Example.ORG/es/1?x",
        "://com/de/",
        "http://x.org",
    ]
    extra_rows = {
        "documents": [{"doc_id": -n, "text": text} for n, text in enumerate(texts, 1)],
        "pages": [{"page_id": -n, "url": url} for n, url in enumerate(urls, 1)],
        "labels": [{"doc_id": None, "quality": 0}, {"doc_id": 1}],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(samples / "sf0.01" / f"{name}.parquet")
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
