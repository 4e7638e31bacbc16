"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from clickmill.sources.local import create_local_dataframe

SYLLABLES = (
    "ba",
    "de",
    "ki",
    "lo",
    "mu",
    "ne",
    "ra",
    "si",
    "tö",
    "vu",
    "zé",
    "pon",
    "gar",
)

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_step_0",
        "_STEP_1",
        "_kept_0",
        "_stays_0",
        "_source_0",
        "_doc_rank_0",
        "_demand",
    ),
    *(
        "row",
        "root",
        "rank",
        "line",
        "count",
        "weight",
        "label",
        "partition",
        "decision",
    ),
    *("doc_rank", "text_hash", "a.b", "odd `name`"),
)


def generate_sentence(rng: random.Random, n_words: int) -> str:
    """Generate a sentence of `n_words` random words."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


def generate_document(rng: random.Random, n_lines: int = 4, n_words: int = 25) -> str:
    """Generate a well-formed document with one sentence per line."""
    return "\n".join(generate_sentence(rng, n_words) for _ in range(n_lines))


def replace_random_words(rng: random.Random, text: str, n_edits: int = 1) -> str:
    """Return the text with `n_edits` random word replacements applied."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = "".join(rng.choices(SYLLABLES, k=3))
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, very short, non-Latin, repetitive and very long texts."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "One",
        "Two WORDS",
        "ÄÖ Über alles nicht 😀 漢字。\r\n\x00 end\x1c.",
        "la " * 400,
        "same line\nsame line\n\n\nother\nsame line",
        generate_sentence(random.Random(7), 70_000),
    ]


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts with ids, plus a duplicate row, a duplicate id and null ids."""
    rng = random.Random(8)
    duplicate = (-5, generate_document(rng))
    id_edge_cases = [
        duplicate,
        duplicate,
        (-5, generate_document(rng)),
        (None, generate_document(rng)),
        (None, generate_document(rng)),
    ]
    return [*enumerate(edge_case_texts(), start=1000), *id_edge_cases]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with a map column and one column per conflicting name."""
    docs_df = create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3, "text")
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return docs_df.withColumns(
        extra_columns | {"meta": create_map(lit("k"), lit(None).cast("int"))}
    )


def preserves_extra_columns(rows: Sequence) -> bool:
    """Return whether the conflicting columns added by `create_documents_df` are unchanged."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes: Iterable[Hashable], has_edge: Callable) -> dict:
    """Map each distinct node to its connected component by checking all pairs."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def majority_bits(hashes: Sequence[int]) -> int:
    """Return a 64-bit mask of the bits that are set in more than half of the hashes."""
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(fingerprint: int) -> int:
    """Convert an unsigned 64-bit fingerprint to Spark's signed bigint representation."""
    return fingerprint - (fingerprint >> 63 << 64)
