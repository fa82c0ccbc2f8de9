"""Format conversations as training text in Spark SQL, with chat templates, role order validation and loss masks."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.documents import text_or_empty
from gridloom.llm.totals import with_exclusive_prefix_sums

START_STATE = "start"

# Transition table: current state -> allowed role -> next state.
ALTERNATING_TRANSITIONS = {
    START_STATE: {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "asked"},
}

# Control tokens of widely used chat tokenizers.
COMMON_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
)

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as `turn_start`, role, `role_end`, text, `turn_end`, `separator`.

    The loss mask includes the text of `trained_roles`, and also their `turn_end` marker if `train_turn_end` is set.
    `transitions` and `final_states` define the valid role sequences. `reserved` strings are escaped like markers.
    """

    turn_start: str
    role_end: str
    turn_end: str
    separator: str = ""
    trained_roles: Sequence[str] = ("assistant",)
    train_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: ALTERNATING_TRANSITIONS
    )
    final_states: Sequence[str] = ("answered",)
    reserved: Sequence[str] = COMMON_CONTROL_TOKENS

    def __post_init__(self) -> None:
        for token in self.role_controls:
            if not token or token[0].isalnum() or _ESCAPE in token:
                raise ValueError(
                    f"{token!r} must start with a symbol and hold no backslash"
                )
        for marker in (self.role_end, self.turn_end):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} overlaps itself, so the end of a text could be taken for it"
                )

    @property
    def states(self) -> list[str]:
        return sorted(
            {
                START_STATE,
                *(
                    target
                    for targets in self.transitions.values()
                    for target in targets.values()
                ),
            }
        )

    @property
    def text_controls(self) -> tuple[str, ...]:
        visible_role_end = [self.role_end.strip()] if self.role_end.strip() else []
        return (self.turn_start, self.turn_end, *visible_role_end, *self.reserved)

    @property
    def role_controls(self) -> tuple[str, ...]:
        return (*self.text_controls, self.role_end)


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>", "\n")
LLAMA3 = ChatTemplate("<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Return one row per `conv_id` with `segments`, their concatenation in `formatted`, and validation columns.

    Each segment has a `text` and a `loss` flag. `valid` is true if the role sequence ends in a final state.
    `bad_turn` is the zero-based index of the first turn with no valid transition, or null. Invalid conversations are
    formatted too; filter on `valid` to drop them.

    Rows are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are kept. A null role or
    text is treated as empty, and rows with a null id form one conversation. Other columns are dropped. Like a
    document, each conversation must fit in a single row. `format_turns` and `judge_orders` have no such limit.
    """
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(_turn_struct())).alias("turns")
    )
    segments = F.flatten(
        F.transform("turns", lambda turn: _turn_segments(turn, template))
    )
    return conversations.withColumns(
        {
            "segments": segments,
            "walk": _run_state_machine(F.col("turns.role"), template),
        }
    ).select(
        "conv_id",
        "segments",
        F.array_join("segments.text", "").alias("formatted"),
        *_validation_columns(F.col("walk"), template),
    )


def format_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Add `segments` to each row without a shuffle, keeping other columns. A null role or text is treated as empty."""
    return turns.withColumn("segments", _turn_segments(_turn_struct(), template))


def judge_orders(
    turns: DataFrame, template: ChatTemplate = CHATML, *, block_size: int = 4096
) -> DataFrame:
    """Compute `valid` and `bad_turn` as in `format_conversations`, even when `conv_id` is heavily skewed.

    Turns are numbered and split into blocks, and the state machine runs over each block from every start state.
    The resulting transitions are composed without revisiting the turns. No text is read, and a row holds at most one
    block, or one entry per `block_size` squared turns.
    """

    def collect_blocks(df: DataFrame, group_id: Column, value_col: str) -> DataFrame:
        steps = F.sort_array(F.collect_list(F.struct("place", value_col)))[value_col]
        return (
            df.groupBy("conv_id", group_id).agg(steps).toDF("conv_id", "place", "steps")
        )

    # Turns with the same number and role are interchangeable, so the partition id can break ties and reduce skew.
    roles = turns.select(
        "conv_id",
        "turn",
        _turn_struct().role.alias("role"),
        F.spark_partition_id().alias("origin"),
    )
    numbered = with_exclusive_prefix_sums(
        roles, [F.asc_nulls_last("turn"), "role", "origin"], ["conv_id"], place=F.lit(1)
    )
    block_id = F.expr(f"place div {block_size}")
    steps = F.col("steps")
    states = F.lit(template.states)
    block_transitions = F.transform(
        states, lambda state: _run_state_machine(steps, template, state)
    )
    composed_transitions = F.transform(
        states, lambda state: _compose_block_transitions(steps, template, state)
    )
    blocks = collect_blocks(numbered, block_id, "role").withColumn(
        "walks", block_transitions
    )
    superblocks = collect_blocks(blocks, block_id, "walks").withColumn(
        "walks", composed_transitions
    )
    results = collect_blocks(superblocks, F.lit("all"), "walks").withColumn(
        "walk", _compose_block_transitions(steps, template)
    )
    return results.select("conv_id", *_validation_columns(F.col("walk"), template))


def parse_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """Parse formatted text back into the `role` and `text` of each turn."""

    def parse_turn(raw_turn: Column) -> Column:
        parts = F.split(
            F.substr(raw_turn, F.lit(len(template.turn_start) + 1)),
            re.escape(template.role_end),
            2,
        )
        return F.struct(
            unescape_text(parts[0], template).alias("role"),
            unescape_text(parts[1], template).alias("text"),
        )

    raw_turns = F.split(formatted, re.escape(template.turn_end + template.separator))
    return F.transform(F.filter(raw_turns, lambda raw_turn: raw_turn != ""), parse_turn)


def extract_loss_text(segments: Column, template: ChatTemplate = CHATML) -> Column:
    """Concatenate and unescape the segments included in the loss."""
    return unescape_text(
        F.array_join(F.filter(segments, lambda segment: segment.loss)["text"], ""),
        template,
    )


def unescape_text(text: Column, template: ChatTemplate = CHATML) -> Column:
    for character in (*sorted({token[0] for token in template.role_controls}), _ESCAPE):
        text = F.replace(text, F.lit(_escape_sequence(character)), F.lit(character))
    return text


def _escape_text(text: Column, control_tokens: Sequence[str]) -> Column:
    """Replace each backslash and the first character of each control token with its Unicode escape sequence."""
    text = F.replace(text, F.lit(_ESCAPE), F.lit(_escape_sequence(_ESCAPE)))
    for first_char in sorted({token[0] for token in control_tokens}):
        suffixes = "|".join(
            re.escape(token[1:]) for token in control_tokens if token[0] == first_char
        )
        text = F.regexp_replace(
            text,
            f"{re.escape(first_char)}(?={suffixes})",
            re.escape(_escape_sequence(first_char)),
        )
    return text


def _escape_sequence(character: str) -> str:
    return (
        f"{_ESCAPE}u{ord(character):04x}"
        if ord(character) <= 0xFFFF
        else f"{_ESCAPE}U{ord(character):08x}"
    )


def _turn_struct() -> Column:
    """Pack a turn into a struct that sorts in conversation order."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    return F.struct(
        F.col("turn").isNull(),
        "turn",
        role.alias("role"),
        text_or_empty().alias("text"),
    )


def _turn_segments(turn: Column, template: ChatTemplate) -> Column:
    is_trained_role = turn.role.isin(*template.trained_roles)
    header = F.concat(
        F.lit(template.turn_start),
        _escape_text(turn.role, template.role_controls),
        F.lit(template.role_end),
    )
    parts = [
        (header, F.lit(False)),
        (_escape_text(turn.text, template.text_controls), is_trained_role),
        (F.lit(template.turn_end), is_trained_role & F.lit(template.train_turn_end)),
    ]
    if template.separator:
        parts.append((F.lit(template.separator), F.lit(False)))
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
    )


def _run_state_machine(
    roles: Column, template: ChatTemplate, start_state: Column | str = START_STATE
) -> Column:
    """Return the last `state` (null after an invalid transition) and the number of accepted turns in `taken`."""

    def apply_transition(acc: Column, role: Column) -> Column:
        cases = (
            F.when((acc.state == state) & (role == allowed_role), target)
            for state, targets in template.transitions.items()
            for allowed_role, target in targets.items()
        )
        state = F.coalesce(*cases)
        return F.struct(
            state.alias("state"),
            (acc.taken + state.isNotNull().cast("int")).alias("taken"),
        )

    return F.aggregate(roles, _initial_state(start_state), apply_transition)


def _compose_block_transitions(
    blocks: Column, template: ChatTemplate, start_state: Column | str = START_STATE
) -> Column:
    """Compose the transitions of consecutive blocks, each given as one result per state in `template.states`."""

    def apply_block(acc: Column, transitions: Column) -> Column:
        result = F.get(
            transitions,
            F.array_position(F.lit(template.states), acc.state).cast("int") - 1,
        )
        return F.struct(
            result.state.alias("state"),
            (acc.taken + F.coalesce(result.taken, F.lit(0))).alias("taken"),
        )

    return F.aggregate(blocks, _initial_state(start_state), apply_block)


def _initial_state(state: Column | str) -> Column:
    return F.struct(F.lit(state), F.lit(0)).cast("struct<state:string,taken:long>")


def _validation_columns(result: Column, template: ChatTemplate) -> list[Column]:
    is_valid = F.coalesce(result.state.isin(*template.final_states), F.lit(False))
    return [
        is_valid.alias("valid"),
        F.when(result.state.isNull(), result.taken).alias("bad_turn"),
    ]
