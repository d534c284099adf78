"""Small test corpora for the text operators. All text, including the spam, is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

_SYLLABLES = "ra mo ten lis vor un ple sha gri don el ba".split()
_STOP_WORDS = "the of and to in a is that for with".split()


def generate_prose(seed: int, n_words: int) -> str:
    rng, parts = Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(parts).strip()


def generate_spam(seed: int, n_words: int) -> str:
    """Generate all-caps text, symbol spam, a keyword list or a repeated word, chosen by seed."""
    words = generate_prose(seed, n_words).split()
    return [
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(words[:1] * n_words),
    ][seed % 4]


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One two THREE four",
    "a a a a",
    "x\n\nx\n \n \nx\r\nx",
    "no\u00a0break em\u2003space \x1c \x85 nul\x00l",
    "İstanbul STRASSE ß ΟΔΟΣ e\u0301 \u0301 ﬁ 😀😀 𓀀 中文没有空格",
    "<s> </s> <unk> <0x41> ▁▁ a<|endoftext|>b <|startoftext|> it's '' 'll",
    "z" * 20_000,
    " " * 700 + "=" * 701 + "ab" * 400,
    generate_prose(0, 30_000),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(
    texts: Iterable[str | None], sources=("web", "books", None)
) -> list[tuple]:
    return [
        (doc_id, text, "en", sources[doc_id % len(sources)], text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, make_document_rows(texts))


def add_duplicate_and_conflicting_columns(
    docs_df: DataFrame, *conflicting_names: str
) -> DataFrame:
    """Duplicate the row with ``doc_id`` 4 and add columns that collide with an operator's own."""
    extra_columns = dict.fromkeys(conflicting_names, F.lit("extra"))
    return docs_df.union(docs_df.filter("doc_id = 4")).withColumns(extra_columns)


def write_corpus(folder, rows: Iterable[tuple], labels: Iterable[tuple] = ()) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), folder / "documents.parquet"
    )
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), folder / "labels.parquet")
    return str(folder)


def query_corpus(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()
