"""Small test corpora. All words, insults and credentials in them are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "sk ve ro ing ald ur fj en ost ma",
    "south": "la mi ño ca do ri te ó gua se",
    "east": "жа ни ко ста ли ю мо вет ра ды",
}
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row identity repeat score size words shard position draw label fingerprint seed evidence cut digest found leaks
    secrets quality toxicity language token weight
""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class TextGenerator:
    """Generates text in a synthetic language with a Zipf-like word frequency distribution."""

    def __init__(self, language: str = "north", seed: int = 0):
        syllables = SYLLABLES[language].split()
        vocab_rng = random.Random(language)
        self.vocabulary = [
            "".join(vocab_rng.choices(syllables, k=1 + min(3, rank // 12)))
            for rank in range(1500)
        ]
        self._weights = [1 / (rank + 3) for rank in range(len(self.vocabulary))]
        self.random = random.Random(seed)

    def words(self, num_words: int) -> list[str]:
        return self.random.choices(self.vocabulary, self._weights, k=num_words)

    def line(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def prose(self, num_lines: int = 4) -> str:
        return "\n".join(
            self.line(self.random.randint(8, 30)).capitalize() + "."
            for _ in range(num_lines)
        )


def words_of(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWER))


def make_document_table(records) -> pa.Table:
    """Build an Arrow table from texts (assigned IDs from 0) or tuples that start with (doc_id, text)."""
    tuples = [
        record if isinstance(record, tuple) else (index, record)
        for index, record in enumerate(records)
    ]
    dicts = [
        dict(zip(DOCUMENT_SCHEMA.names, record))
        | {"n_chars": record[1] and len(record[1]) or 0}
        for record in tuples
    ]
    return pa.Table.from_pylist(dicts, DOCUMENT_SCHEMA)


def documents(spark, records) -> DataFrame:
    return spark.createDataFrame(make_document_table(records)).coalesce(2)


def make_labels_df(spark, pairs) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, pair)) for pair in pairs], schema)
    )


def make_benchmark_df(spark, records) -> DataFrame:
    return documents(spark, records).select(F.col("doc_id").alias("item_id"), "text")


def make_edge_case_records() -> list[tuple]:
    """Build records covering nulls in every column, blank texts, a very long text and word, and duplicate rows and IDs."""
    generator = TextGenerator(seed=99)
    duplicate_record = (5, generator.prose(), "north", "a")
    return [
        (0, None, None, None),
        (1, "", "north", "a"),
        (2, " \t\r\n", None, "a"),
        (3, generator.prose(6_000), "north", None),
        (4, "x" * 100_000, "north", "b"),
        duplicate_record,
        duplicate_record,
        (6, generator.prose(), "north", "b"),
        (6, generator.prose(), "north", "b"),
        (7, "\x00 \u00a0\U0001f600 İß 42", None, "b"),
        (None, generator.prose(), "north", "a"),
    ]


def make_edge_case_documents(spark) -> DataFrame:
    """Build a DataFrame of :func:`make_edge_case_records` with ``CONFLICTING_COLUMN_NAMES`` as extra string columns."""
    return documents(spark, make_edge_case_records()).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )
