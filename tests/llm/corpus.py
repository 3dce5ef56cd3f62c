"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc version words h ids spans start end score simhash component_id node n_words n_tokens "
    "shingle passage lang_pred data kept candidates label weight n_chars_within "
    "word n id root text_id copies groups digest row own_row fold likeness"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t ",
    "word",
    "It's we'll they've  I'M   don't\n\nNew  line.\r\n",
    "<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "ÉCOLE école é İstanbul ΟΔΟΣ straße ǅ",
    "日本語のテキスト、句読点。 😀👍🏽 \U0001d518",
    "nul\x00byte \x1c\x85\xa0 　 end",
    "3.14,15;9:2!6?5 a.b,c </w> x</w>",
    "a" * 3000,
]

_FRAGMENTS = [
    *" \n\t.,!?'(<|>1aAsltrve",
    "  ",
    "'ll",
    "the",
    "ing",
    "é",
    "́",
    "ß",
    "Σ",
    "\xa0",
]
_FRAGMENTS += ["　", "\x1c", "日", "😀", "<|endoftext|>", "<|startoftext|>"]

# Short texts with many token boundary edge cases.
text_strategy = st.one_of(
    st.lists(st.sampled_from(_FRAGMENTS), max_size=14).map("".join), st.text()
)


def random_text(
    seed: int, n_words: int, syllables: str = "ba ko mi ta lu re so ni ve da"
) -> str:
    """Generate a text of random words with one to four syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[Document]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(0, 60_000)], start=1000))
    return [
        *rows,
        (2000, "twice over"),
        (2000, "twice over"),
        (2000, "other"),
        (None, "no id"),
    ]


def make_docs_df(
    spark: SparkSession, rows: Iterable[Document], **extra_columns: list
) -> DataFrame:
    """Build a multi-partition documents DataFrame with added columns to expose name collisions."""
    ids, texts = list(zip(*rows)) or ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    conflicting = {name: F.lit("in the way") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(pa.table(columns)).repartition(3).withColumns(conflicting)
    )


def read_sample_rows(sample_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    values = pq.read_table(
        f"{sample_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
