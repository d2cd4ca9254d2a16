"""Small test corpora. All text is synthetic."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ka lo mi nu re sa ti vo we zu é ñ".split()
_FUNCTION_WORDS = "the of and to in is that".split()

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = """doc row hash kept dropped count spans start end block group votes quality token_ids
    n_words n_tokens epoch position host verdict kind value _digest _word _bits""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudowords and function words."""
    rng, words = random.Random(seed), []
    for index in range(n_words):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if index % 4 == 1 else pseudoword
        words.append(
            word + (".\n" if index % 30 == 29 else ". " if index % 10 == 9 else " ")
        )
    return "".join(words).rstrip(". \n") + "."


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"edit{rng.randrange(50)}"]
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Build rows with nulls, empty and very long texts, duplicates, and special characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (903, "one"),
        (904, "ONE"),
        (None, generate_text(900, 70)),
        (None, generate_text(901, 70)),
        (905, generate_text(901, 70)),
        (None, None),
        (906, generate_text(902, 80)),
        (906, generate_text(902, 80)),
        (907, generate_text(903, 60)),
        (907, generate_text(904, 60)),
        (-908, "\xa0no\xa0break \x00 nul \x1c\x85 😀 İß 漢字 e\u0301 \ufeff"),
        (2**62, generate_text(905, 200_000)),
    ]


def read_sample_rows(folder: str) -> Rows:
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def frame(spark: SparkSession, rows: Rows, *, clashing: bool = True) -> DataFrame:
    """Create a multi-partition DataFrame of ``rows``, adding ``CONFLICTING_COLUMNS`` by default."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS if clashing)
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
