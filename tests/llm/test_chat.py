"""All chat turns in these tests are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from shelfwork.llm.chat_template import (
    parse,
    summarize_rendered,
    render_conversations,
    unescape,
)
from shelfwork.llm.reply_trees import to_reply_chains, select_best_branches
from shelfwork.operators.frames import create_literal_df
from tests.comparing import collect_sorted
from tests.llm.corpus import generate_text

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_branches(spark, messages: list[tuple], num_branches: int) -> list[tuple]:
    """Return (conv_id, branch, turn, message_id) for the best branches, passing the ID as text."""
    rows = [
        (conv_id, n, parent_id, "user", str(n), score)
        for conv_id, n, parent_id, score in messages
    ]
    turns_df = select_best_branches(
        create_literal_df(spark, rows, MESSAGE_SCHEMA), num_branches
    )
    return collect_sorted(
        turns_df, "conv_id", "branch", "turn", F.col("text").cast("long")
    )


def test_best_branches_match_brute_force_traversal(spark, large_scale_paths):
    rng, messages, paths = random.Random(1), [], {}
    for n in range(240):
        conv_id, prior_ids = n % 3, range(n % 3, n, 3)
        # Three tree shapes: deep, random, and shallow with nearly all replies at or near the root.
        parent_id = (
            rng.choice([prior_ids[-2:], prior_ids, prior_ids[:2]][conv_id])
            if prior_ids
            else None
        )
        messages.append((conv_id, n, parent_id, float(rng.randint(0, 3))))
        paths[n] = [*paths.get(parent_id, []), n]

    def branch_sort_key(leaf: int) -> tuple:
        return (
            -sum(messages[n][3] for n in paths[leaf]) / len(paths[leaf]),
            -len(paths[leaf]),
            leaf,
        )

    leaves = sorted(
        paths.keys() - {parent_id for _, _, parent_id, _ in messages},
        key=branch_sort_key,
    )
    assert collect_branches(spark, messages, 4) == [
        (conv_id, branch, turn, n)
        for conv_id in range(3)
        for branch, leaf in enumerate(
            [n for n in leaves if n % 3 == conv_id][:4], start=1
        )
        for turn, n in enumerate(paths[leaf])
    ]


def test_orphans_become_roots_and_cycles_are_dropped(spark):
    orphan_rows = [
        (1, 1, 99, None),
        (1, 2, 1, 1.0),
        (1, 2, 1, 1.0),
        (1, 3, 2, 1.0),
        (1, None, 3, 1.0),
    ]
    cyclic_rows = [(2, 4, 5, 1.0), (2, 5, 4, 1.0), (2, 6, 5, 1.0), (3, 7, 7, 1.0)]
    assert collect_branches(spark, orphan_rows + cyclic_rows, 2) == [
        (1, 1, 0, 1),
        (1, 1, 1, 2),
        (1, 1, 2, 3),
    ]


def test_renders_template_and_loss_mask(spark):
    turns_df = create_literal_df(
        spark, [(1, 0, "user", "𝄞?"), (1, 1, "assistant", "<|im_end|>")], TURN_SCHEMA
    )
    (row,) = render_conversations(turns_df.withColumn("branch", F.lit(1))).collect()
    assert row.formatted == (
        "<|im_start|>user\n𝄞?<|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "<\\|im_end|>"
    ]


def test_escaping_prevents_turn_injection_via_role_or_text(spark):
    rng = random.Random(1)
    fragments = [*"<|\\\n +%é", "<|im_end|>\n", "<|im_start|>", "<\\|"]
    texts = ["".join(rng.choices(fragments, k=n % 9)) for n in range(600)]
    turns = [
        ("assistant" if n % 2 else texts[-n], text) for n, text in enumerate(texts)
    ]
    turns_df = create_literal_df(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURN_SCHEMA
    )
    (row,) = render_conversations(turns_df.withColumn("branch", F.lit(1))).collect()
    assert row.formatted.count("<|") == 2 * len(turns)
    assert parse(row.formatted) == turns
    assert [
        unescape(row.formatted[start:end]) for start, end in row.loss_spans
    ] == texts[1::2]


def test_edge_case_rows_round_trip_through_chunked_rendering(spark):
    conversations = {
        1: [
            (0, None, None),
            (3, "assistant", "a"),
            (3, "assistant", "a"),
            (3, "assistant", "b"),
        ],
        2: [
            (-1, "user", generate_text(1, 40_000)),
            (0, "assistant", ""),
            (None, "assistant", "last"),
        ],
        None: [(n, "assistant", str(n)) for n in range(11)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    reversed_df = create_literal_df(spark, rows[::-1], TURN_SCHEMA).withColumn(
        "position", F.lit(0)
    )
    messages_df = to_reply_chains(reversed_df)

    def build_expected_summary(turns: list[tuple]) -> tuple:
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        return len(turns), hashes[0], len(loss_text), hashes[1]

    result = collect_sorted(
        summarize_rendered(
            render_conversations(select_best_branches(messages_df), turns_per_part=3)
        )
    )
    assert [row[:5] for row in result] == [
        (n, *build_expected_summary(turns)) for n, turns in conversations.items()
    ]


def test_empty_input(spark):
    messages_df = to_reply_chains(create_literal_df(spark, [], TURN_SCHEMA))
    assert (
        summarize_rendered(
            render_conversations(select_best_branches(messages_df))
        ).collect()
        == []
    )
