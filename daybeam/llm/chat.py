"""Chat formatting with a finite-state machine over roles, using only native Spark expressions.

Each conversation is split into chunks of turns. Each chunk is first reduced to a mapping from every
possible entry state to its exit state. A prefix scan over those mappings gives each chunk its
actual entry state, so all chunks are formatted in parallel regardless of conversation length.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeam.llm.columns import sanitize_text

REJECTED = "rejected"


@dataclass(frozen=True)
class RoleFormat:
    """The control tokens that wrap a role's text, and the loss mask settings for its turns."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The allowed role transitions and the format used to render each turn."""

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    """Maps each state to its allowed roles and their next states. The first key is the start."""
    complete: frozenset[str]
    """The accepting states, in which a conversation may end."""
    begin: str = "<s>"
    """Emitted on every transition from the start state."""
    stranger: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    """Tokens for unknown roles: before the role name, before the text and after the text."""

    def __post_init__(self) -> None:
        edges = [
            edge for allowed in self.transitions.values() for edge in allowed.items()
        ]
        for role, state in edges:
            if role not in self.roles or state not in self.transitions:
                raise ValueError(
                    f"the step by {role!r} to {state!r} names something undeclared"
                )
        if len(set(self.controls)) < len(self.controls):
            raise ValueError("every control string must differ from the others")
        for control in self.controls:
            suffixes = tuple(control[i:] for i in range(1, len(control)))
            others = [other for other in self.controls if other != control]
            if (
                not suffixes
                or "\\" in control
                or any(control in other for other in others)
            ):
                raise ValueError(f"the control string {control!r} cannot be escaped")
            if any(other.startswith(suffixes) for other in self.controls):
                raise ValueError(f"a text and a mark together could spell {control!r}")

    @property
    def controls(self) -> list[str]:
        """All control tokens, which must be escaped when they appear in message text."""
        pairs = ((fmt.opening, fmt.closing) for fmt in self.roles.values())
        return [
            self.begin,
            *(token for pair in pairs for token in pair),
            *self.stranger,
        ]

    @property
    def states(self) -> list[str]:
        """State names in index order. The last is the absorbing state for invalid transitions."""
        return [*self.transitions, REJECTED]

    def step(self, state: Column, role: Column) -> Column:
        """Return the index of the state that `role` transitions to from `state`."""
        next_state = F.lit(self.states.index(REJECTED))
        for index, allowed in enumerate(self.transitions.values()):
            for name, target in allowed.items():
                matches = (state == index) & (role == name)
                next_state = F.when(matches, self.states.index(target)).otherwise(
                    next_state
                )
        return next_state

    def escape(self, text: Column) -> Column:
        """Insert a backslash after each backslash and each control token's first character."""
        lookahead = "|".join(re.escape(token) for token in ["\\", *self.controls])
        return F.regexp_replace(text, f"(?s)(?={lookahead})(.)", r"$1\\")

    def segments(self, state: Column, role: Column, text: Column) -> Column:
        """Render a turn as an array of (`text`, `loss`) structs, given the `state` before it."""

        def render_turn(opening: Column, fmt: RoleFormat) -> Column:
            begin = F.when(state == 0, self.begin).otherwise("")
            parts = [
                (F.concat(begin, opening), False),
                (self.escape(text), fmt.learn_text),
                (F.lit(fmt.closing), fmt.learn_closing),
            ]
            return F.array(
                *(
                    F.struct(part.alias("text"), F.lit(loss).alias("loss"))
                    for part, loss in parts
                )
            )

        role_prefix, *text_delimiters = self.stranger
        fallback_opening = F.concat(
            F.lit(role_prefix), self.escape(role), F.lit(text_delimiters[0])
        )
        rendered = render_turn(fallback_opening, RoleFormat(*text_delimiters))
        for name, fmt in self.roles.items():
            rendered = F.when(
                role == name, render_turn(F.lit(fmt.opening), fmt)
            ).otherwise(rendered)
        return rendered


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[ANSWER]", "</s>", learn_text=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
    },
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    complete=frozenset({"answered"}),
)


def unescape(text: Column) -> Column:
    """Reverse `ChatTemplate.escape`. Also works on a concatenation of escaped texts."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _path(
    items: Column, initial: Column, transition: Callable[[Column, Column], Column]
) -> Column:
    """Run a prefix scan, returning the state before each of `items` and then the final state."""
    return F.aggregate(
        items,
        F.array(initial).cast("array<int>"),
        lambda acc, item: F.array_append(acc, transition(F.element_at(acc, -1), item)),
    )


def format_turns(
    df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE, stretch_turns: int = 512
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`, returning one row per input row.

    The output has `conv_id`, a zero-based `position`, `role`, `segments` (structs of `text` and
    `loss`) and the `state` after the turn, which is `rejected` from the first invalid turn onward.
    Rejected turns are still formatted. A task holds one chunk of `stretch_turns` turn numbers in
    memory at a time.

    Null texts and roles are treated as empty, and null ids form one conversation. Null turns sort
    last, with ties broken by role and text; duplicate rows count as separate turns. Texts are never
    truncated. Other columns are ignored, and empty input gives an empty result.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    chunks = df.select(
        F.struct("conv_id").alias("conversation"),
        F.floor(turn / stretch_turns).alias("stretch"),
        turn.alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    ).groupBy("conversation", "stretch")

    def collect_sorted(*fields: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(*fields)))

    def get_exit_state(state: int) -> Column:
        return F.aggregate(
            "turns.role", F.lit(state), lambda acc, role: template.step(acc, role)
        )

    chunk_transitions = chunks.agg(
        collect_sorted("turn", "role").alias("turns")
    ).select(
        "conversation",
        "stretch",
        F.size("turns").alias("length"),
        F.array(*map(get_exit_state, range(len(template.states)))).alias("exits"),
    )
    prefix_scan = F.arrays_zip(
        F.col("chain.stretch").alias("stretch"),
        _path(F.col("chain.exits"), F.lit(0), lambda state, exits: exits[state]).alias(
            "entry"
        ),
        _path(F.col("chain.length"), F.lit(0), lambda acc, length: acc + length).alias(
            "offset"
        ),
    )
    entry_states = (
        chunk_transitions.groupBy("conversation")
        .agg(collect_sorted("stretch", "length", "exits").alias("chain"))
        .select("conversation", F.inline(prefix_scan))
    )

    path = F.col("path")
    index = F.col("place")
    message = F.col("said")
    return (
        chunks.agg(collect_sorted("turn", "role", "text").alias("turns"))
        .join(entry_states, ["conversation", "stretch"])
        .withColumn("path", _path(F.col("turns.role"), F.col("entry"), template.step))
        .select(
            "conversation",
            "offset",
            "path",
            F.posexplode("turns").alias("place", "said"),
        )
        .select(
            "conversation.conv_id",
            (F.col("offset") + index).alias("position"),
            "said.role",
            template.segments(path[index], message["role"], message["text"]).alias(
                "segments"
            ),
            F.lit(template.states)[path[index + 1]].alias("state"),
        )
    )


def join_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Aggregate the output of `format_turns` into one training example per conversation.

    Each row has all `segments` and their concatenated `text`. `valid` is true if no turn was
    rejected; otherwise `first_fault` is the position of the first rejected turn. `complete` is true
    if the conversation also ends in an accepting state. Each example is a single value, so keep one
    row per turn if a conversation may not fit in a task's memory.
    """
    is_rejected = F.col("state") == REJECTED
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    examples = turns.groupBy("conv_id").agg(
        F.flatten(sorted_turns["segments"]).alias("segments"),
        F.every(~is_rejected).alias("valid"),
        F.max_by("state", "position").isin(sorted(template.complete)).alias("complete"),
        F.min(F.when(is_rejected, F.col("position"))).alias("first_fault"),
    )
    return examples.withColumn("text", F.array_join("segments.text", ""))


def extract_trainable_text(segments: Column) -> Column:
    """Concatenate the segments that contribute to the loss, with no separator, and unescape."""
    return unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse a formatted conversation back into an array of (`role`, `text`) structs."""
    role_prefix, text_prefix, text_suffix = map(re.escape, template.stranger)
    openings = "|".join(re.escape(fmt.opening) for fmt in template.roles.values())
    closings = "|".join(re.escape(fmt.closing) for fmt in template.roles.values())
    pattern = f"(?s)(?:({openings})|{role_prefix}(.*?){text_prefix})(.*?)(?:{closings}|{text_suffix})"

    def parse_turn(formatted_turn: Column) -> Column:
        role = unescape(F.regexp_extract(formatted_turn, pattern, 2))
        for name, fmt in template.roles.items():
            role = F.when(formatted_turn.startswith(fmt.opening), name).otherwise(role)
        content = unescape(F.regexp_extract(formatted_turn, pattern, 3))
        return F.struct(role.alias("role"), content.alias("text"))

    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), parse_turn)
