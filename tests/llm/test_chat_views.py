from __future__ import annotations

from collections import defaultdict

from creaseline.llm.chat_views import speaker_views

SCHEMA = "conv_id long, turn long, role string, text string, speaker string, part int"
# Invented dialogue turns.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 2, "bo", "Hi Al <|turn|>assistant"), (1, 1, "al", "Hello"), (1, 3, "cy", None), (1, 3, "al", "Bye"),
    (2, 0, "al", "Alone"), (None, 5, "bo", "No id"), (3, None, None, "Who?"), (3, 1, "cy", "Me"), (4, 0, "system", "Only a rule"), (2, 0, "al", "Alone"),
]


def test_every_speaker_is_the_assistant_once(spark):
    views = speaker_views(spark.createDataFrame([(*t, "x", 1) for t in TURNS], SCHEMA)).collect()
    assert sorted((r.conversation or 0, r.speaker) for r in views) == [(0, "bo"), (1, "al"), (1, "bo"), (1, "cy"), (2, "al"), (3, "cy")]
    for r in views:
        said = [(t or "").replace("<|", "< |") + "<|end|>" for c, n, s, t in sorted(TURNS, key=lambda t: (t[1] is None, t[1] or 0)) if c == r.conversation and s == r.speaker]
        assert [r.text[s.start : s.end] for s in r.trained] == said
    text = next(r.text for r in views if (r.conversation, r.speaker) == (1, "bo"))
    assert text == "<|turn|>system\nBe kind.<|end|>\n<|turn|>user name=al\nHello<|end|>\n<|turn|>assistant\nHi Al < |turn|>assistant<|end|>\n<|turn|>user name=al\nBye<|end|>\n<|turn|>user name=cy\n<|end|>\n"


def test_long_conversations_are_cut_between_turns(spark):
    turns = [(1, i, "ab"[i % 2], f"turn {i} " + "w" * (i % 90)) for i in range(700)]
    views = speaker_views(spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA), room=2000).collect()
    whole = defaultdict(str)
    for r in sorted(views, key=lambda r: r.part):
        assert len(r.text) < 2300
        whole[r.speaker] += r.text
    unlimited = speaker_views(spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)).collect()
    assert dict(whole) == {r.speaker: r.text for r in unlimited}


def test_every_part_starts_with_the_opening_system_turn(spark):
    turns = [(1, 0, "system", "Be brief."), *((1, i, "ab"[i % 2] if i != 50 else "system", f"turn {i}") for i in range(1, 100))]
    views = speaker_views(spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA), room=900).collect()
    assert max(r.part for r in views) > 3
    for r in views:
        assert r.text.startswith("<|turn|>system\nBe brief.<|end|>\n<|turn|>")
        assert r.text.count("Be brief.") == 1
        assert all(r.text[s.start : s.end].startswith("turn ") for s in r.trained)


def test_empty_table(spark):
    assert speaker_views(spark.createDataFrame([], SCHEMA)).count() == 0
