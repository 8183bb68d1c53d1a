"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = """key host line lines line_no decision profile own id root size position block shard count draw piece
    length start tokens row features rating prediction probability score verdict value kind owner label cell floor
    _salt _hot _block a.b""".split()


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words, so texts share phrases only when a test deliberately introduces overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.sample(alphabet, rng.randint(3, 6))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, unusual characters, and a duplicate."""
    return [
        (9001, None, "odd"),
        (9002, "", None),
        (9003, " \t\n\r\n\v\f", "odd"),
        (None, random_text(9004, 70), "odd"),
        (
            9005,
            "\n".join(random_text(seed, 40) for seed in range(10_000, 11_000)),
            None,
        ),
        (
            9006,
            "Ünï 𝒳\N{NO-BREAK SPACE}y\0z \x1c \N{KELVIN SIGN} <|endoftext|> #$%",
            "odd",
        ),
        (9007, random_text(9007, 60), "odd"),
        (9007, random_text(9007, 60), "odd"),
        (-(2**63), "one", ""),
    ]


def add_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal value ``mine`` for each name in ``COLLIDING_COLUMN_NAMES``."""
    return df.withColumns({name: lit("mine") for name in COLLIDING_COLUMN_NAMES})


def is_jvm_only_plan(plan: str) -> bool:
    """Return whether a physical plan runs entirely in the JVM."""
    return not re.search("Python|Pandas|Arrow", plan)
