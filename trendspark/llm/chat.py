"""Format and validate conversations for training using a chat template's role state machine."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.documents import text_or_empty
from trendspark.operators.sequence import pair_adjacent_rows
from trendspark.operators.skew import lookup_join
from trendspark.scratch import Scratch


@dataclass(frozen=True)
class Role:
    """A state in the conversation state machine, entered on each turn with this role.

    ``follows`` lists the roles allowed to precede it. ``opens`` and ``closes`` indicate whether it
    may start or end a conversation. ``loss`` includes the turn's text in the training loss.
    """

    follows: tuple[str, ...] = ()
    opens: bool = False
    closes: bool = False
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The allowed roles and the turn format: opening, role, separator, text, closing.

    The three markers and the ``reserved`` strings are control strings. Roles and texts are escaped
    by doubling backslashes and inserting a backslash after the first character of each control
    string, so no control string remains and ``unescape`` restores the original. ``loss_on_closing``
    includes the closing marker in the loss so the model learns to end its turns.
    """

    roles: Mapping[str, Role]
    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    between_turns: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    loss_on_closing: bool = False

    def __post_init__(self) -> None:
        for control in self.controls:
            if len(control) < 2 or "\\" in control:
                raise ValueError(
                    f"{control!r} needs two characters or more, and no backslash"
                )
        for marker in (self.separator, self.closing):
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} ends as it begins, so a text could run into it"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear in an escaped role or text."""
        return (self.opening, self.separator, self.closing, *self.reserved)

    @staticmethod
    def unescape(text: str) -> str:
        """Restore an escaped role or text to its original value."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text, yielding the unescaped (role, text) of each turn."""
        markers = map(
            re.escape, (self.opening, self.separator, self.closing + self.between_turns)
        )
        turn_pattern = re.compile("(.*?)".join(markers), re.DOTALL)
        position = 0
        while position < len(formatted):
            if not (turn_match := turn_pattern.match(formatted, position)):
                raise ValueError(f"no whole turn begins at character {position}")
            yield self.unescape(turn_match[1]), self.unescape(turn_match[2])
            position = turn_match.end()


ASSISTANT_TEMPLATE = ChatTemplate(
    {
        "system": Role(opens=True),
        "user": Role(follows=("system", "assistant"), opens=True),
        "assistant": Role(follows=("user", "tool"), closes=True, loss=True),
        "tool": Role(follows=("assistant", "tool")),
    }
)


def format_chats(
    turns: DataFrame, template: ChatTemplate = ASSISTANT_TEMPLATE
) -> DataFrame:
    """Format each row of ``turns`` (conv_id, turn, role, text) as segments with a loss mask.

    Returns ``conv_id``, ``turn``, ``role``, ``segments`` as an array of (text, loss), and the
    ``fault`` and ``fault_turn`` from ``find_invalid_conversations``, both null for a valid
    conversation. Concatenating the segments in ``turn`` order gives the conversation's text.

    No rows are dropped, so callers decide which validation errors to tolerate. A null role or text
    is treated as empty, unknown roles are excluded from the loss, and a null ``conv_id`` is flagged
    as ``no conversation``. Texts are shuffled only if the error table is too large to broadcast.
    """
    role = text_or_empty("role")
    has_loss = _role_has_flag(role, template, "loss")
    header = F.concat(
        F.lit(template.opening),
        _escape_control_strings(role, template),
        F.lit(template.separator),
    )
    parts = [
        (header, F.lit(False)),
        (_escape_control_strings(text_or_empty(), template), has_loss),
        (F.lit(template.closing), has_loss & F.lit(template.loss_on_closing)),
        (F.lit(template.between_turns), F.lit(False)),
    ]
    segments = F.array(
        [F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts]
    )
    formatted = turns.select(
        "conv_id", "turn", role.alias("role"), segments.alias("segments")
    )
    validated = lookup_join(
        formatted, find_invalid_conversations(turns, template), "conv_id", "left"
    )
    error = F.when(F.isnull("conv_id"), "no conversation").otherwise(F.col("fault"))
    return validated.withColumn("fault", error)


def find_invalid_conversations(
    turns: DataFrame, template: ChatTemplate = ASSISTANT_TEMPLATE
) -> DataFrame:
    """Return a materialized table (conv_id, fault_turn, fault) of invalid conversations.

    Only the first error in turn order is reported. Within a turn, the precedence is
    ``unnumbered turn``, ``repeated turn``, ``unknown role``, ``wrong opening``, ``out of turn``,
    then ``unfinished``. Turn numbers may have gaps. The state is just the latest role, so each
    transition depends only on the previous turn, and conversations of any length can be validated
    in blocks across tasks.
    """
    scratch = Scratch()
    unique_turns = scratch.write(
        turns.filter("conv_id IS NOT NULL")
        .groupBy("conv_id", "turn")
        .agg(F.min(text_or_empty("role")).alias("role"), F.count("*").alias("copies"))
    ).withColumn("step", F.struct("turn", "role"))
    numbered_turns = unique_turns.filter("turn IS NOT NULL")
    transitions = pair_adjacent_rows(
        numbered_turns, ["conv_id"], "turn", "step", "step"
    )
    boundary_turns = numbered_turns.groupBy("conv_id").agg(
        F.min("step").alias("head"), F.max("step").alias("tail")
    )

    is_valid_transition = F.lit(False)
    for name, state in template.roles.items():
        is_valid_transition |= (F.col("after.role") == name) & F.col(
            "before.role"
        ).isin(*state.follows)
    is_known_role = F.col("role").isin(*template.roles)
    turn_errors = unique_turns.select(
        "conv_id",
        F.least(
            _error_when(1, "unnumbered turn", "turn", F.isnull("turn")),
            _error_when(2, "repeated turn", "turn", F.col("copies") > 1),
            _error_when(3, "unknown role", "turn", ~is_known_role),
        ).alias("found"),
    )
    boundary_errors = boundary_turns.select(
        "conv_id",
        F.least(
            _error_when(
                4,
                "wrong opening",
                "head.turn",
                ~_role_has_flag(F.col("head.role"), template, "opens"),
            ),
            _error_when(
                6,
                "unfinished",
                "tail.turn",
                ~_role_has_flag(F.col("tail.role"), template, "closes"),
            ),
        ),
    )
    transition_errors = transitions.select(
        "conv_id", _error_when(5, "out of turn", "after.turn", ~is_valid_transition)
    )

    errors = turn_errors.union(boundary_errors).union(transition_errors).dropna()
    first_errors = errors.groupBy("conv_id").agg(F.min("found").alias("found"))
    invalid_conversations = scratch.write(
        first_errors.select("conv_id", "found.fault_turn", "found.fault")
    )
    scratch.keep_last()
    return invalid_conversations


def _error_when(rank: int, error_name: str, turn_col: str, condition: Column) -> Column:
    fields = (
        F.col(turn_col).alias("fault_turn"),
        F.lit(rank).alias("rank"),
        F.lit(error_name).alias("fault"),
    )
    return F.when(condition, F.struct(*fields))


def _role_has_flag(role: Column, template: ChatTemplate, flag: str) -> Column:
    """Check whether the template sets the named flag for the role."""
    return role.isin(
        [name for name, state in template.roles.items() if getattr(state, flag)]
    )


def _escape_control_strings(text: Column, template: ChatTemplate) -> Column:
    control_pattern = "|".join(rf"\Q{control}\E" for control in template.controls)
    return F.regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")
