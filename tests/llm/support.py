"""Helpers for building small synthetic corpora."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
_SYLLABLES = "ka lo mi ne su ra te vi po de an or el is um bé ñu gö".split()

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "row id_key text_key node label block size copies rank slot kept keep reason script weight "
    "source_key target lines line position start length anchor owner uniform col a.b group runs "
    "parent depth content stretch left count key vector cell score place"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds have no long common substring."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_document_rows(texts, lang="en", source="web") -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge cases.

    Includes nulls in every column, empty, blank and very long texts, a duplicate row and a
    duplicate ID.
    """
    duplicate_row = (1004, generate_text(1004, 90), "en", "web")
    return [
        (1000, None, "en", "web"),
        (1001, "", None, None),
        (1002, " \t\n\r\n\x0b\x0c", "en", ""),
        (1003, generate_text(1003, 60_000), "en", "books"),
        duplicate_row,
        duplicate_row,
        (1005, generate_text(1005, 70), None, "web"),
        (1005, generate_text(1006, 70) + "\n", "en", None),
        (None, generate_text(1007, 80), "en", "web"),
        (None, None, None, None),
        (
            -7,
            "Ünï\x00code \U0001f600 한국어 İ ſ é ΟΔΟΣ <|endoftext|> it's",
            "ko",
            "wëb",
        ),
    ]


def table(rows) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(spark, rows, num_partitions: int = 3):
    return spark.createDataFrame(table(rows)).repartition(num_partitions)


def with_clashing_columns(docs_df):
    return docs_df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def write_corpus(folder, rows, benchmark=()) -> str:
    """Write the documents (plus clashing columns) and benchmark as Parquet; return the folder."""
    docs_table = table(rows)
    for name in CLASHING_COLUMNS:
        docs_table = docs_table.append_column(name, pa.repeat(name, len(docs_table)))
    pq.write_table(docs_table, folder / "documents.parquet")
    benchmark_columns = {"item_id": pa.array(range(len(benchmark)), pa.int64())}
    benchmark_columns["text"] = pa.array(benchmark, pa.string())
    pq.write_table(pa.table(benchmark_columns), folder / "benchmark.parquet")
    return str(folder)


def read_rows(folder: str) -> list[tuple]:
    docs_table = pq.read_table(f"{folder}/documents.parquet", columns=SCHEMA.names)
    return [tuple(row.values()) for row in docs_table.to_pylist()]


def expected_per_document(folder: str, reference_fn) -> Counter:
    """Return a multiset with one ``(doc_id, *reference_fn(text))`` tuple per document."""
    return Counter(
        (doc_id, *reference_fn(text or "")) for doc_id, text, *_ in read_rows(folder)
    )
