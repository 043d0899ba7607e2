"""Test chat formatting against a sequential state machine, using synthetic conversations."""

import random
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from daybeam.llm.chat import (
    INSTRUCT_TEMPLATE,
    REJECTED,
    RoleFormat,
    ChatTemplate,
    format_turns,
    join_turns,
    extract_trainable_text,
    parse_turns,
)
from tests.builders import make_df, collect_sorted_rows, spark_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def make_conversations(spark, *role_sequences):
    rows = [
        (conv_id, turn, ROLES[role_code], role_code)
        for conv_id, sequence in enumerate(role_sequences)
        for turn, role_code in enumerate(sequence)
    ]
    return make_df(spark, TURNS_SCHEMA, rows[::-1])


def test_formats_conversation_with_loss_on_assistant_turns_only(spark):
    (example,) = join_turns(format_turns(make_conversations(spark, "suata"))).collect()
    assert (
        example.text
        == "<s>[SYS]s[/SYS][INST]u[/INST][ANSWER]a</s>[TOOL]t[/TOOL][ANSWER]a</s>"
    )
    assert [segment.text for segment in example.segments if segment.loss] == ["a", "a"]


def test_reports_first_invalid_turn(spark):
    examples = join_turns(
        format_turns(make_conversations(spark, "ua", "uau", "a", "uasu", "uuaa", "ux"))
    )
    assert collect_column(examples, "valid", "conv_id") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert collect_column(examples, "complete", "conv_id") == [True] + [False] * 5
    assert collect_column(examples, "first_fault", "conv_id") == [
        None,
        None,
        0,
        2,
        1,
        1,
    ]


@pytest.mark.parametrize("stretch_turns", [1, 3, 512])
def test_parallel_chunks_match_sequential_state_machine(spark, stretch_turns):
    # Tool turns require an odd number of prior user turns, so state depends on the full history.
    template = ChatTemplate(
        {
            name: RoleFormat(f"({name})", f"(/{name})", True, True)
            for name in ROLES.values()
        },
        {
            "start": {"user": "odd"},
            "odd": {"user": "even", "assistant": "odd", "tool": "odd"},
            "even": {"user": "odd", "assistant": "even"},
        },
        frozenset({"even"}),
    )
    rng = random.Random(14)
    role_sequences = [
        "u" + "".join(rng.choices("uuaaaaat", k=rng.randrange(25))) for _ in range(40)
    ]

    def get_next_state(state, role_code):
        return template.transitions.get(state, {}).get(ROLES[role_code], REJECTED)

    expected = [
        (conv_id, position, state)
        for conv_id, sequence in enumerate(role_sequences)
        for position, state in enumerate(
            [*accumulate(sequence, get_next_state, initial="start")][1:]
        )
    ]
    turns = format_turns(
        make_conversations(spark, *role_sequences), template, stretch_turns
    )
    assert collect_sorted_rows(turns, "conv_id", "position", "state") == expected
    first_turn_segments = turns.filter("position = 0").first().segments
    assert first_turn_segments == [("<s>(user)", False), ("u", True), ("(/user)", True)]


def test_arbitrary_text_and_roles_round_trip_without_turn_injection(spark):
    rng = random.Random(15)
    fragments = [
        *INSTRUCT_TEMPLATE.controls,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "$1",
        "\n",
        "é",
        " ",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)
    ]
    texts.append("a long answer </s>\n" * 50_000)
    roles = [rng.choice([*ROLES.values(), None, "[SAYS]\\"]) for _ in texts]
    rows = [
        (turn % 7, turn, *message) for turn, message in enumerate(zip(roles, texts))
    ]
    examples = join_turns(
        format_turns(make_df(spark, TURNS_SCHEMA, rows), stretch_turns=50)
    )
    parsed_df = examples.select(
        "conv_id", parse_turns(F.col("text")), extract_trainable_text(F.col("segments"))
    )
    for conv_id, turns, trainable_text in parsed_df.collect():
        expected = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert turns == expected
        assert trainable_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 4, "user", "b"),
        (None, 4, "user", "a"),
    ]
    rows += [
        (None, 4, "assistant", None),
        (None, -9, "user", "first"),
        (None, 4, "user", "a"),
    ]
    name_collision_df = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        {"stretch": F.lit("x"), "state": F.lit(1)}
    )
    turns = format_turns(name_collision_df).withColumn(
        "said", F.col("segments")[1]["text"]
    )
    assert collect_column(turns, "said", "position") == [
        "first",
        "",
        "a",
        "a",
        "b",
        "last",
    ]
    assert collect_sorted_rows(join_turns(turns), "conv_id", "first_fault") == [
        (None, 3)
    ]


def test_formats_long_conversation_across_partitions_without_python_udfs(spark):
    df = spark.range(20_000).selectExpr(
        "1L AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "'hi' AS text",
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        turns = format_turns(df, stretch_turns=100)
        aggregates = (
            F.count("*"),
            F.count_if(F.col("state") == REJECTED),
            F.max("position"),
        )
        partition_stats = turns.groupBy(F.spark_partition_id()).agg(*aggregates)
        _, sizes, rejected_counts, max_positions = zip(*partition_stats.collect())
    assert (sum(sizes), sum(rejected_counts), max(max_positions)) == (
        20_000,
        0,
        19_999,
    ) and max(sizes) < 6000
    assert "Python" not in get_physical_plan(join_turns(turns))


@pytest.mark.parametrize(
    "change",
    [
        {"begin": "#"},
        {"begin": "[INST]"},
        {"begin": "INST"},
        {"begin": "a["},
        {"transitions": {"start": {"user": "nowhere"}}},
    ],
)
def test_rejects_ambiguous_or_invalid_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)
