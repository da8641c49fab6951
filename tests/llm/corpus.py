"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import get_query_plan

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """
    row document key size start count words verdict kept fingerprint first hash item item_id items
    shingles score grade taken target copies stays content prefix original findings shard _band
    _salt ids n_tokens
""".split()

_FUNCTION_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ka lo mi ren tus vé pa shi dor um ñe bra".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate synthetic twelve-word sentences, one per line."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_FUNCTION_WORDS) if position % 4 == 1 else pseudoword

    words = [generate_word(position) for position in range(n_words)]
    lines = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return "\n".join(f"{line.capitalize()}." for line in lines)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading and   trailing \n\n blanks\t\n",
    "ÉCOLE École école STRASSE straße İstanbul ΟΔΟΣ. J̌ é, done",
    "no break   wide　   next\u0085 line  \x1c \x00 end",
    "it's we'll 'd don't.'s 12,345.67 x.y!?z <|endoftext|> a<|endoftext|>. <|startoftext|>b",
    "日本語のテキスト 🙂🙂 👩‍💻, done",
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "ha ha ha ha ha # * $ % & | < >",
    "x" * 30_000,
    generate_text(1, 40_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case texts, duplicate texts, a duplicate row, a reused ID and null IDs."""
    sources = ["web", None, "", "Books"]
    rows = [
        (7 * n - 20, text, sources[n % 4]) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(500, generate_text(2), "web"), (501, generate_text(2), "Books")]
    rows += [(502, generate_text(3), "web")] * 2
    rows += [(503, generate_text(4), "web"), (503, generate_text(5), None)]
    return rows + [
        (None, generate_text(6), "web"),
        (None, generate_text(2), None),
        (2**63 - 1, generate_text(7), ""),
    ]


def make_arrow_table(
    rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark, rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to test for name collisions."""
    df = spark.createDataFrame(make_arrow_table(rows, schema)).repartition(3)
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in schema.names}
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_sql(data_dir: str, table_name: str, query: str) -> pa.Table:
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'")
        return db.sql(query).to_arrow_table()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plan_matches(df: DataFrame, pattern: str) -> bool:
    nodes = re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)
    return any(re.search(pattern, node) for node in nodes)
