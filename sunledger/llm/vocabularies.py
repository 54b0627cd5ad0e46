"""Locate tokenizer files and broadcast them to executors."""

import os
import string
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

MAX_FILE_BYTES = 64 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file so that executors do not need a local copy."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is over {MAX_FILE_BYTES} bytes, too large for a vocabulary"
        )
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check if a tokenizer marks word ends and drops whitespace, allowing per-word encoding."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if (
        not getattr(tokenizer.model, "end_of_word_suffix", None)
        or not tokenizer.pre_tokenizer
    ):
        return False
    pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
    samples = [f"{word}{space}{word}" for word in "a1." for space in string.whitespace]
    splits_on_whitespace = all(
        [piece for piece, _ in pre_tokenise(text)] == text.split() for text in samples
    )
    return splits_on_whitespace and all(
        token.split() == [token] for token in added_tokens
    )
