"""Test corpus helpers. All texts, names, numbers and credentials are synthetic."""

import random
import re
import string
from collections import Counter

SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st ou ly".split()
FUNCTION_WORDS = "the of and to a in is that it for was on with as be by".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Two  WORDS\n",
    "non\u00a0breaking\u2003spaces\x1cand\x85controls\x00here",
    "İstanbul ΟΔΟΣ ǅ Straße e\u0301 J\u030c \ufeff ﬁ \u212a",
    "😀 日本語のテキスト 𝔘𝔫𝔦 it's we'll 3.14 <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "x" * 5000,
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate deterministic sentences of pseudowords mixed with English function words."""
    rng, words = random.Random(seed), []
    for index in range(n_words):
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.35 else pseudoword
        word = word.capitalize() if index % 12 == 0 else word
        words.append(word + "." if index % 12 == 11 else word)
    return " ".join(words)


def make_edge_case_rows(texts=()) -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows for the given texts, followed by edge cases.

    Appends ``EDGE_CASE_TEXTS``, a very long text, a duplicate row, a duplicate ID and a null ID.
    """
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_prose(0, 30_000)]))
    return [*rows, rows[0], (0, generate_prose(1, 40)), (None, generate_prose(2, 40))]


def documents(spark, rows, *extra_columns: str):
    """Create a ``(doc_id, text)`` DataFrame with three partitions.

    ``extra_columns`` are added as constant columns to test for column name collisions.
    """
    extra_exprs = [f"'extra' AS `{name}`" for name in extra_columns]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return docs_df.selectExpr("*", *extra_exprs)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def as_multiset(rows) -> Counter:
    """Return rows as a multiset, converting nested lists to tuples to make them hashable."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, rows))
