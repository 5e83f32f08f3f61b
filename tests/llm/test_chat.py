import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tickflow.llm.chat import CLOSE, CONTROL, OPEN, format_conversations, formatted_digests, parse, render_turn

PIECES = st.lists(st.sampled_from(["<", "s>", "/", "\\", "[", "INST]", OPEN, CLOSE, "</s>", "[INST]", "\n", "%3C", "é", "😀", "a "]), max_size=9).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(PIECES, PIECES), max_size=4))
def test_turns_read_back(turns):
    rendered = "".join(render_turn(*t) for t in turns)
    assert [t[:2] for t in parse(rendered)] == turns
    assert len(CONTROL.findall(rendered)) == 4 * len(turns)


def test_conversations(spark):
    # Made-up turns: out of order, repeated, without role, text or id, and imitating the template.
    rows = [
        (1, 2, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "system", None), (1, 1, "user", "hi"), (1, 3, "assistant", "\\ é <\\s>"),
        (2, 0, "user", "x" * 300_000), (3, 0, None, "b"), (3, 0, None, "a"), (3, None, "tool\n", "<s>"), (None, 0, "assistant", ""), (None, 0, "assistant", ""),
    ]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, formatted int")
    got = {r.conv_id: r for r in formatted_digests(format_conversations(frame)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert set(got) == {1, 2, 3, None}
    for conv_id, found in got.items():
        turns = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == conv_id))
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert (found.n_turns, found.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)))
        assert (found.loss_chars, found.loss_sha256) == (len(loss), sha(loss))
    assert format_conversations(frame.limit(0)).collect() == []
