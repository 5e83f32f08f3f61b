import os

import pytest
from sentencepiece import SentencePieceProcessor

from tickflow.llm import token_counts
from tickflow.llm.token_counts import TokenCounter, document_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


#: Made-up texts with spaces, line breaks, special strings and rare characters.
TEXTS = [
    "", " ", "  ", "a", " a ", "a  b   c", "\n", "\n\n a\n", "The\nThe", "a \n b", "▁x▁▁ y", "</s> <s><unk>", "tab\there\r\nnew",
    "é é ﬁ 　 \xa0", "日本語のテキスト 漢字", "\x00\x01 a", "😀😀 👩‍👩‍👧", "    indented()\n        more", "word" * 500, "don't stop-it, now... (really?)",
]


def test_counts_equal_the_library(spark, path, small, monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_PARTS", 40_000)
    monkeypatch.setattr(token_counts, "SLICE_CHARS", 700)
    with open(path, "rb") as file:
        counter = TokenCounter(file.read())
    assert counter.divisible and len(counter.whole_tokens) > 20_000
    library = SentencePieceProcessor(model_file=path)
    texts = TEXTS + [a + b for a in TEXTS for b in TEXTS] + [r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    assert [counter.count(t) for t in texts] == [len(library.encode(t or "")) for t in texts]


def test_query_covers_odd_rows(spark, path, tmp_path):
    rows = [(1, None, 5), (2, "", 6), (None, "two words", 7), (2, "x " * 5000, 8)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").write.parquet(str(tmp_path / "documents.parquet"))
    library = SentencePieceProcessor(model_file=path)
    want = {(i, len((t or "").encode()), n := len(library.encode(t or "")), n > 4096) for i, t, _ in rows}
    assert {tuple(r) for r in document_tokens(spark, str(tmp_path)).collect()} == want
