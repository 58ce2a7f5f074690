"""Small test corpora. All text, including the toxic and garbled samples, is synthetic."""

import random
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import make_df

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "key",
    "_key",
    "id",
    "copy",
    "salt",
    "label",
    "score",
    "kept",
    "position",
    "origin",
    "a.`b",
)

# Edge cases for splitting, case folding and encoding.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "x",
    "12345 !?",
    "É é İ ẞ ΟΔΟΣ",
    "no break space\x85next\x1cfield",
    "é 각 \U0001f956\U0001f956 中文",
    "nul\x00byte�",
    "it's we'll I'M 'tis '' don't",
    "a<|endoftext|> b <|startoftext|>.",
    "trailing  \n\n  spaces   ",
)


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        make_df(spark, schema_ddl, rows)
        .repartition(3)
        .select("*", *[F.lit(name).alias(name) for name in CLASHING_NAMES])
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with the edge-case texts, a very long text, a duplicate row, and duplicate, null and extreme ids."""
    extra_rows = [
        (100, prose(0, 60_000)),
        (101, "twice"),
        (101, "twice"),
        (102, "one"),
        (102, "other"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (None, "no id"),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "most"),
    ]


def prose(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ba", "de", "ki", "lo", "mu", "ran", "ses", "tor"),
) -> str:
    """Generate seeded random text with two to four syllables per word."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_TO_LOWER)
