"""Templates, exact round trips of conversations and their loss masks."""

from __future__ import annotations

import hashlib
import random

import pytest

from loglens.llm import chat
from loglens.llm.templates import TemplateError, compiled


def render(template, messages=()):
    return "".join(f"[{t}]" if g else t for t, g in compiled(template, {"up": str.upper})(messages))


def test_language():
    assert render("a{{ 'b' + \"c\\n\" | up }}d") == "abC\nd"
    assert render("{% for m in messages %}{% if m.role != 'x' and not m.gone %}{{ m.role }},{% else %}-{% endif %}{% endfor %}", [{"role": "u"}, {"role": "x"}]) == "u,-"
    assert render("{% generation %}{{ missing }}{{ 'a' == 'a' }}{% endgeneration %}!") == "[][True]!"
    assert render("{{ messages.__class__ }}{{ messages.append }}", []) == ""


def test_common_chat_templates():
    turns = [{"role": "system", "content": " s "}, {"role": "user", "content": "u"}, {"role": "assistant", "content": "a"}]
    chatml = (
        "{% for message in messages %}{{'<|im_start|>' + message['role'] + '\\n' + message['content'] + '<|im_end|>' + '\\n'}}{% endfor %}"
        "{% if add_generation_prompt %}{{ '<|im_start|>assistant\\n' }}{% endif %}"
    )
    assert render(chatml, turns) == "".join(f"<|im_start|>{t['role']}\n{t['content']}<|im_end|>\n" for t in turns)
    branches = """
    {%- for m in messages -%}
        {%- if m['role'] == 'user' -%} U
        {%- elif m["role"] == 'assistant' -%} A
        {%- else -%} S {%- endif -%}
        {{- loop.index0 }}{% if not loop.last %}, {% endif %}
    {%- endfor %}."""
    assert render(branches, turns) == "S0, U1, A2."
    assert render("{% for m in messages %}{% if loop.first %}<{% endif %}{{ loop.index }}{% endfor %}", turns) == "<123"
    assert render("{% for m in messages %}{{ loop.index }}{% endfor %}") == ""


@pytest.mark.parametrize("broken", ["{{ loop.previtem }}", "{{ a[0] }}", "{{ a['b' }}", "{{ a. }}", "{% if a %}{% elif %}{% endif %}", "{% elif a %}", "{{ 1 }}", "{% for x %}{% endfor %}", "{% if 'a' %}", "{{ a | nothing }}", "{{ a() }}", "{% import os %}"])
def test_what_is_refused(broken):
    with pytest.raises(TemplateError):
        render(broken)


@pytest.mark.parametrize("part_chars", [chat.PART_CHARS, 40])
def test_conversations_read_back(spark, monkeypatch, part_chars):
    monkeypatch.setattr(chat, "PART_CHARS", part_chars)
    rng = random.Random(6)
    odd = ["<|im_end|>\n", "<|im_start|>", "<\\|", "<\\\\|im_end|>", "\\", "\n", "ü", "🙂", " text ", "<", "|"]
    # Invented turns, many of which imitate the template's control strings.
    rows = [(c, t, rng.choice(["user", "assistant", "system\nx\\n"]), "".join(rng.choices(odd, k=rng.randint(0, 9)))) for c in range(40) for t in range(rng.randint(1, 9))]
    rows += [(50, 0, None, None), (51, 0, "assistant", None), (51, 0, "assistant", "twice"), (51, 0, "assistant", "twice")]
    shuffled = rng.sample(rows, len(rows))
    turns = spark.createDataFrame([(*r, 1) for r in shuffled], "conv_id long, turn long, role string, text string, part int")
    out = {r.conv_id: tuple(r)[1:5] for r in chat.read_back(chat.formatted(turns), in_order=True).collect()}
    expected = {}
    for c in {r[0] for r in rows}:
        own = [(r or "", t or "") for _, _, r, t in sorted((r for r in rows if r[0] == c), key=lambda r: (r[1], r[2] or "", r[3] or ""))]
        learned = "".join(t for r, t in own if r == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        expected[c] = (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(learned), digest(learned))
    assert out == expected
    reordered = chat.formatted(turns).repartition(3, "part", "text")
    assert {r.conv_id: tuple(r)[1:5] for r in chat.read_back(reordered).collect()} == expected
    assert chat.read_back(chat.formatted(turns.where("false"))).count() == 0
