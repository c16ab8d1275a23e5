"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

COMMON_WORDS = ("the", "of", "and", "to", "a", "in", "that", "is")
SYLLABLES = (
    "ba",
    "den",
    "fo",
    "gri",
    "ka",
    "lun",
    "mé",
    "no",
    "pra",
    "sil",
    "tu",
    "ver",
    "wo",
    "zam",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two  WORDS",
    "nul\x00byte and no\u00a0break\u2003space \x1c here\x85too",
    "ÉTÉ été İstanbul ΟΔΟΣ Straße e\u0301 ﬁn 日本語の文 😀👍🏽",
    "<|endoftext|> it's<|startoftext|>12,345.6 </s>",
    "x" * 70_000,
)

# Column names that the operators use for intermediate and output columns.
CLASHING_NAMES = (
    "row",
    "key",
    "size",
    "copy",
    "COPIES",
    "repeat",
    "rate",
    "shard",
    "slot",
    "rank",
    "offset",
    "part",
    "label",
    "score",
    "kept",
    "n_words",
    "n_tokens",
    "text_hash",
    "listed_id",
    "component_id",
    "start",
    "end",
    "item_id",
    "distance",
    "block",
    "first",
    "shuffle_key",
    "odd.name",
)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate a word sequence unique to the seed, in which every third word is a stop word."""
    rng = Random(seed)
    return [
        (
            rng.choice(COMMON_WORDS)
            if position % 3 == 0
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for position in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    """Return the output of :func:`generate_words` joined with spaces."""
    return " ".join(generate_words(seed, count))


def replace_words(
    words: list[str], positions: Iterable[int], prefix: str = "new"
) -> str:
    """Replace the words at the given positions and join the result with spaces."""
    position_set = set(positions)
    return " ".join(
        f"{prefix}{position}" if position in position_set else word
        for position, word in enumerate(words)
    )


def generate_near_miss_texts(count: int) -> list[str]:
    """Generate texts with 100 shared and 13 unique words, giving a pairwise Jaccard similarity of 0.787."""
    template = generate_text(0, 100)
    return [
        template
        + "".join(f" page{page_index}word{word_index}" for word_index in range(13))
        for page_index in range(count)
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    complete_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return make_df(spark, DOCUMENT_SCHEMA, complete_rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CLASHING_NAMES`` that is not already present."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns),
    )


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component. Nodes are numbered from 0."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]
