"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from hashlib import sha256

from coverbook.llm import chat
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpora import with_colliding_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PARTS_TYPE = f"array<struct<{', '.join(f'{name} {kind}' for name, kind in chat.PART_FIELDS.items())}>>"


def formatted(spark, rows, **options):
    turns = chat.with_text_parts(
        with_colliding_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    )
    return chat.format_conversations(turns, **options)


def test_arbitrary_text_round_trips_without_control_string_injection(spark):
    rng = random.Random(0)
    fragments = [
        *chat.CONTROL_STRINGS,
        chat.CONTENT_START,
        "\n",
        *r"< [ \ \\ /s> s> INST] | é😀 $1".split(),
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    convs = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(1 + n % 5)
        ]
        for n in range(200)
    ]
    rows = [
        (conv_id, turn_idx, *turn)
        for conv_id, conv in enumerate(convs)
        for turn_idx, turn in enumerate(conv)
    ]
    examples = chat.parse_formatted_examples(
        formatted(spark, rng.sample(rows, len(rows)))
    ).collect()
    assert len(examples) == len(convs)
    for example in examples:
        conv = convs[example.conv_id]
        assert [tuple(turn) for turn in example.turns] == conv
        assert example.learnt == [text for role, text in conv if role == "assistant"]
        markers = re.findall(
            "|".join(map(re.escape, chat.CONTROL_STRINGS)), example.formatted
        )
        assert markers == ["<s>", "<|", "</s>"] * len(conv)


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Voilà <|image|>"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "AUDIO", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "pdf", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": "ok"},
        {"type": "image"},
        None,
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns = spark.createDataFrame(
        rows, f"conv_id int, turn int, role string, parts {PARTS_TYPE}"
    )
    examples = chat.format_conversations(turns)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(examples))
    (example,) = chat.parse_formatted_examples(examples).collect()
    assert example.formatted == (
        "<s>user<|content|>Voilà <\\|image|>\n<|image|>\n<|audio|></s>"
        "<s>assistant<|content|><|document|>\nok\n<|image|>\n</s>"
        "<s>user<|content|></s>"
    )
    encoded = example.formatted.encode()
    assert [
        (encoded[part.start :][: part.length], part.uri, part.n_tokens)
        for part in example.attachments
    ] == [
        (b"<|image|>", "a.png", 3),
        (b"<|audio|>", "b.wav", 38),
        (b"<|document|>", "c.pdf", 2048),
        (b"<|image|>", None, 256),
    ]
    assert (example.learnt, example.text_tokens, example.attachment_tokens) == (
        ["ok", ""],
        5,
        2345,
    )


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "é<" * 200_000
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, None, None), (None, 2, "assistant", long_text)]
    transcript = (
        f"\n\nuser\na\nuser\na\nuser\nb\nassistant\n{long_text}\nassistant\nlast\n"
    )
    digests = [
        sha256(text.encode()).hexdigest() for text in (transcript, f"{long_text}last")
    ]
    actual = collect_rows(chat.compute_audit_digests(formatted(spark, rows)))
    assert actual == [
        (None, 6, digests[0], len(long_text) + 4, digests[1], len(transcript) + 6 * 16)
    ]


def test_concatenated_segments_match_unsegmented_conversation(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"text {turn}")
        for turn in range(1000)
    ]
    unsegmented_df = formatted(spark, rows)
    assert get_physical_plan(unsegmented_df).count("Exchange") == 1
    (full_example,) = chat.parse_formatted_examples(unsegmented_df).collect()
    segments = (
        chat.parse_formatted_examples(formatted(spark, rows, turns_per_example=64))
        .orderBy("segment")
        .collect()
    )
    assert [len(segment.turns) for segment in segments] == [64] * 15 + [40]
    assert "".join(segment.formatted for segment in segments) == full_example.formatted
    assert sum((segment.learnt for segment in segments), []) == full_example.learnt


def test_empty_input_returns_no_rows(spark):
    assert chat.compute_audit_digests(formatted(spark, [])).collect() == []
