"""Chat templates: rendering, errors and exact round trips. All turns are made up."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.chat import TURNS, Node, TemplateError, compile_template, conversation_digests, fold, parse, read_turns, unescape

PARTS = st.lists(st.sampled_from(["#", "##", "###", "\\", "\\h", "</turn>", "</", "turn>", "\n", " ", "a", "é"]), max_size=8).map("".join)


def test_language():
    source = "{% for x in xs %}{% if loop.first %}<{% elif x.a == 'b' and not loop.last %}{{ 'q' + x.a | upper }}{% else %}{{ x.z }}.{% endif %}{% endfor %}"
    assert compile_template(source)(xs=[{"a": "b"}, {"a": "b"}, {"a": "b"}])[0] == "<qB."
    assert fold(parse("a{{ 'b' + 'c' | upper }}{% if 1 == 2 %}x{% else %}d{% endif %}")) == Node("block", None, (Node("text", "abCd"),))
    assert compile_template("{{ x.__class__ }}{{ y }}")(x="s")[0] == ""
    for bad in ("{% for x %}{% endfor %}", "{% if a %}", "{{ a( }}", "{{ a | exec }}", "{{ a.b() }}", "{% endif %}"):
        with pytest.raises(TemplateError):
            compile_template(bad)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]) | PARTS, PARTS), max_size=5))
def test_round_trip(turns):
    text, spans = compile_template(TURNS)(messages=[{"role": r, "text": t} for r, t in turns])
    assert read_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_digests(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    turns = defaultdict(list)
    for r in rows.collect():
        turns[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    found = {r.conv_id: r for r in conversation_digests(rows).collect()}
    assert found.keys() == turns.keys()
    for conv, said in turns.items():
        said.sort()
        whole = "".join(f"{r}\n{t}\n" for _, _, r, t in said)
        learnt = "".join(t for _, _, r, t in said if r == "assistant")
        assert found[conv][1:5] == (len(said), sha256(whole.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest())
    assert conversation_digests(rows.limit(0)).count() == 0
