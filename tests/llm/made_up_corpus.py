"""Helpers for building small test corpora. All texts, including any credentials in them, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.tables import create_local_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 34 !?",
    "Ünï\u00a0cödé \u2028 日本語 🙂\x00x",
    "so so",
    "so so",
]
# Column names that collide with the operators' internal temporary columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "others",
    "group",
    "label",
    "size",
    "spans",
    "key",
    "draw",
    "rare",
    "redacted",
    "a.b",
)


def random_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def random_text(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(random_words(seed, count, alphabet))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index, word in zip(
        rng.sample(range(len(words)), num_replacements),
        random_words(seed + 10**6, num_replacements),
    ):
        words[index] = word
    return " ".join(words)


def split(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", data.lower() if lower else data)


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame that includes ``CONFLICTING_COLUMNS``. IDs default to a sequence starting at 0."""
    df = create_local_frame(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_sorted_rows(df: DataFrame) -> list[dict]:
    """Collect rows sorted by the first column, nulls last. Assert that ``CONFLICTING_COLUMNS``, if present, are unchanged."""
    rows = df.toArrow().sort_by(df.columns[0]).to_pylist()
    if CONFLICTING_COLUMNS[-1] in df.columns:
        assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
