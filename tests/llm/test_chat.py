import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rosterlink.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from rosterlink.llm.queries import compute_chat_digests
from tests.llm.support import table, with_conflicting_columns
from tests.support import to_multiset

# All turns in this file are synthetic test data.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    ]
    return conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "two"),
        (1, 0, "user", "😀?"),
        (1, 1, "assistant", "one</s>"),
    ]
    row = format_conversations(table(spark, rows, TURNS_SCHEMA)).first()
    assert (
        row.formatted
        == "<s>[ROLE]user[/ROLE]😀?</s><s>[ROLE]assistant[/ROLE]one␛e[TURN]two</s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_mask
    ] == ["one␛e", "two"]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "\n", "<|more|>", "<|end|>", (), "\\")],
)
def test_control_tokens_in_text_or_role_cannot_inject_turns(spark, template):
    control_tokens = [
        template.open_message,
        template.close_role,
        template.next_turn,
        "[INST]",
    ]
    fragments = [
        *control_tokens,
        template.close_message,
        template.escape,
        *"abe<[/s>|\n😀",
    ]
    rng = random.Random(0)

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(1 + n % 9)
        ]
        for n in range(150)
    ]
    rows = [
        (n, i, *turn)
        for n, conversation in enumerate(conversations)
        for i, turn in enumerate(conversation)
    ]
    rng.shuffle(rows)
    formatted = F.col("formatted")
    parsed = format_conversations(table(spark, rows, TURNS_SCHEMA), template).select(
        "conv_id",
        parse_turns(formatted, template),
        extract_masked_texts(formatted, F.col("loss_mask"), template),
    )
    assert sorted(parsed.collect()) == [
        (n, conversation, [text for role, text in conversation if role == "assistant"])
        for n, conversation in enumerate(conversations)
    ]


def test_handles_nulls_long_text_and_duplicate_rows(spark):
    long_text = "é</s>" * 200_000
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", "c"),
        ("assistant", ""),
        ("x", "d"),
    ]
    rows = [
        *[
            (1, None, "x", "d"),
            (1, 2, "assistant", None),
            (1, 1, None, "c"),
            (1, -5, "user", "b"),
        ],
        *[(1, -5, "user", "a")] * 2,
        (None, 0, "assistant", long_text),
    ]
    turns = with_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "segment", "turns", "formatted"
    )
    expected = [
        expected_digests(1, expected_turns),
        expected_digests(None, [("assistant", long_text)]),
    ]
    assert to_multiset(
        compute_chat_digests(turns).drop("formatted_chars")
    ) == to_multiset(expected)
    assert compute_chat_digests(turns.limit(0)).collect() == []


def test_segments_large_conversation_without_python_udfs(spark, capsys):
    conversation = [
        ("user" if i % 3 == 0 else "assistant", str(i)) for i in range(3_000)
    ]
    turns = table(
        spark, [(1, i, *turn) for i, turn in enumerate(conversation)], TURNS_SCHEMA
    )
    assert format_conversations(turns).count() == 12
    digests = compute_chat_digests(turns)
    assert digests.first()[:5] == expected_digests(1, conversation)
    digests.explain()
    assert "Python" not in capsys.readouterr().out


def test_segments_large_conversation_with_tied_or_null_turn_numbers(spark):
    tied_turns = spark.range(100_000).selectExpr(
        "1L AS conv_id",
        "if(id < 60000, 7L, NULL) AS turn",
        "if(id % 3 = 0, 'user', 'assistant') AS role",
        "string(id % 1000) AS text",
    )
    turns = tied_turns.union(
        table(
            spark, [(1, 300, "user", "between"), (2, 7, "user", "apart")], TURNS_SCHEMA
        )
    )
    mask_sizes = format_conversations(turns).select(F.size("loss_mask")).collect()
    assert len(mask_sizes) == 235 + 157 + 2 and max(mask_sizes) == (256,)
    tied_values = [
        ("user" if n % 3 == 0 else "assistant", str(n % 1_000)) for n in range(100_000)
    ]
    conversation = [
        *sorted(tied_values[:60_000]),
        ("user", "between"),
        *sorted(tied_values[60_000:]),
    ]
    expected = [
        expected_digests(1, conversation),
        expected_digests(2, [("user", "apart")]),
    ]
    assert to_multiset(
        compute_chat_digests(turns).drop("formatted_chars")
    ) == to_multiset(expected)


@pytest.mark.parametrize("turns_per_segment", [1, 2, 5])
def test_merges_messages_across_segments(spark, turns_per_segment):
    roles = random.Random(0).choices(["user", "assistant", "</s>"], [2, 3, 2], k=60)
    conversation = [(role, f"[TURN]{i}" * (i % 3)) for i, role in enumerate(roles)]
    turns = table(
        spark, [(1, 2 * i, *turn) for i, turn in enumerate(conversation)], TURNS_SCHEMA
    )
    formatted = F.col("formatted")
    segments = format_conversations(turns, turns_per_segment=turns_per_segment).select(
        "segment",
        formatted,
        parse_turns(formatted, open_role=F.col("open_role")),
        extract_masked_texts(formatted, F.col("loss_mask")),
    )
    _, texts, parsed, masked_texts = zip(*sorted(segments.collect()))
    assert "".join(texts) == format_conversations(turns).first().formatted
    assert sum(parsed, []) == conversation
    assert sum(masked_texts, []) == [
        text for role, text in conversation if role == "assistant"
    ]


@pytest.mark.parametrize(
    "change",
    [{"escape": "<"}, {"next_turn": "</s>"}, {"next_turn": "##"}, {"close_role": ""}],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
