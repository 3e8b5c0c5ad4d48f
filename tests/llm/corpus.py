"""Small corpora for operator tests. All text, including the insults, is synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.runtime.literals import create_local_dataframe

# Column names that operators use internally or that need quoting. Input columns with these names must be preserved.
PASSTHROUGH_COLUMNS = (
    "row",
    "key",
    "draw",
    "node",
    "group",
    "line",
    "lines",
    "kept",
    "count",
    "_bin",
    "_salt",
    "odd.name",
)

SYLLABLES = {
    "aa": "ka lo mi na ru te ko sa mu ri".split(),
    "bb": "sch ein ung ber ach keit ü ö ver lich".split(),
    "cc": "да ни ко ло ми ра ст во пе жи".split(),
}


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, lang: str = "aa") -> str:
    return " ".join(words(rng, count, lang))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word replacements, insertions or deletions to the text."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = words(
            rng, rng.randint(len(tokens) < 2, 1), "bb"
        )
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add all ``PASSTHROUGH_COLUMNS``."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_local_dataframe(
        spark, padded_rows, "doc_id long, text string, lang string, source string"
    )
    return df.repartition(partitions).withColumns(
        {name: lit(name) for name in PASSTHROUGH_COLUMNS}
    )


def assert_passthrough_columns_preserved(rows: Sequence) -> None:
    assert all(row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS)


def shingles(text: str | None, width: int) -> frozenset:
    """Return the set of word shingles in the text (naive reference implementation)."""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
