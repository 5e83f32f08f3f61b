"""Counts the tokens that a sentencepiece BPE model gives whole texts.

Merges never reach across a place where no vocabulary string could lie, so a
text can be cut before each space and around each line break, once the
vocabulary is seen to hold no string across such places. Parts that alone are
one token are counted by looking them up; only the others are merged by the
library, once for each different part.
"""

from __future__ import annotations

import functools
import os
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tickflow.llm.storage import table

SPACE = "▁"
PARTS = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
CUT = re.compile(f"(?<=[^{SPACE}]){SPACE}")
SLICE_CHARS = 1_000_000
KNOWN_PARTS = 500_000


class TokenCounter(dict):
    """The token counts of parts met so far; ``count`` adds up those of a text."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.encoder = SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        normal = [p.piece for p in spec.pieces if p.type == p.NORMAL]
        rules = spec.normalizer_spec
        plain = rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces and rules.escape_whitespaces
        defined = any(p.type == p.USER_DEFINED for p in spec.pieces)
        #: Whether texts may be cut into parts at all.
        self.divisible = plain and not defined and not any("\n" in p or CUT.search(p) for p in normal)
        self.whole_tokens = {p: 1 for p in normal if PARTS.fullmatch(p) and (p == SPACE or self._merged(p) == 1)} if self.divisible else {}
        self.update(self.whole_tokens)

    def _merged(self, part: str) -> int:
        """Tokens of a part; the library puts a space before each text, and a line break keeps it apart."""
        if part[0] == SPACE:
            return len(self.encoder.encode(part[1:], num_threads=1)) if len(part) > 1 else 1
        return len(self.encoder.encode("\n" + part, num_threads=1)) - self.line_break - 1

    @functools.cached_property
    def line_break(self) -> int:
        return len(self.encoder.encode("\n", num_threads=1)) - 1

    def __missing__(self, part: str) -> int:
        if len(self) >= KNOWN_PARTS:
            self.clear()
            self.update(self.whole_tokens)
        n = self[part] = self.line_break if part == "\n" else self._merged(part)
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.divisible:
            return len(self.encoder.encode(text, num_threads=1))
        text = SPACE + text.replace(" ", SPACE)
        total = at = 0
        while at < len(text):
            cut = CUT.search(text, at + SLICE_CHARS) if len(text) - at > SLICE_CHARS else None
            end = cut.start() if cut else len(text)
            total += sum(map(self.__getitem__, PARTS.findall(text, at, end)))
            at = end
        return total


@functools.lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    """The counter of this Python worker, which outlives its tasks."""
    return TokenCounter(model)


def token_count(text: F.Column | str, model: bytes) -> F.Column:
    """Tokens of a text column without begin, end or added tokens; 0 for null and empty texts.

    ``model`` is the content of a sentencepiece model file.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(model).count).astype("int64")

    return count(F.coalesce(text, F.lit("")))


def document_tokens(spark: SparkSession, base: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizers`` is the folder of the model file, by default that of the
    environment variable TOKENIZER_DIR. The file is read once, here.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = table(spark, base, "documents").select("doc_id", size.alias("n_bytes"), token_count("text", model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
