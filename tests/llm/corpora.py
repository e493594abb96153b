"""Small test corpora and helpers. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.sources.frames import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bits bucket col count digest doc example fold group_id keep kept kept_text key label line "
    "n_dropped n_tokens node pos position rank score text_hash trains weight words"
).split()

# Texts that tokenizers and splitters tend to get wrong.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "  two  spaces \t tab\r\nand\x0b\x0cmore \n ",
    "it's John's, they'll've 'quoted' don't",
    "no break  wide　  line\u0085 next \n᠎ x\x1c \x1f\ny",
    "ΟΔΟΣ ΣΑΣ İstanbul ẞ ÉCOLE é ́ a≠ ﬁn",
    "before<|endoftext|>after <|endoftext|> <|startoftext|>x <|ENDOFTEXT|> <|endoftext",
    "日本語のテキスト 😀😀 nul\x00inside \x00 12345 3.14,x_y-z",
    "a" * 5000 + " " + "é" * 300,
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and conflicting extra columns."""
    df = create_small_dataframe(spark, list(rows), DOCUMENTS_SCHEMA).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate ``count`` synthetic words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    """Generate sentences with about ``count`` synthetic, letters-only words in total."""
    syllables = "ka lo mi ne ru sa te vo bi du fe go".split()

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.randint(1, 3)))

    sentences = (
        " ".join(generate_word() for _ in range(10)) for _ in range(max(count // 10, 1))
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def assert_matches_sql(spark: SparkSession, data_dir: str, query_name: str) -> None:
    """Assert that a named query returns the same result as its reference SQL in DuckDB."""
    conn = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = conn.sql(queries.read_sql_definition(query_name))
    actual = getattr(queries, query_name)(spark, data_dir)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
