"""Chat template formatting for training data, with round-trip validation.

Each turn is rendered, parsed back and compared with its source. On a mismatch, stricter escaping is
applied and the check is repeated. This leaves ordinary text unchanged and prevents content from
injecting a turn. Only built-in Spark expressions are used.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import sanitize_text


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar `(turn_start role role_end text turn_end separator)*`.

    Roles and text must not contain a delimiter or a `reserved` string. Content is escaped with
    numeric character references, such as `&#60;` for `<`.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        if not all(re.match(r"[^&#;0-9]", token) for token in self._role_controls):
            raise ValueError(
                "A control string must start with a character that references lack"
            )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from content that is already escaped."""
        suffix = F.lit(self.turn_end + self.separator)
        return F.concat(
            F.lit(self.turn_start), role, F.lit(self.role_end), text, suffix
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (`role`, `text`) structs.

        Malformed turns are null. The whole array is null if any text precedes the first turn.
        """

        def parse_turn(segment: Column) -> Column:
            role_end = F.instr(segment, self.role_end)
            turn_end = F.instr(segment, self.turn_end)
            text_start = role_end + len(self.role_end)
            is_valid = (role_end > 0) & (text_start <= turn_end)
            is_valid &= F.substr(segment, turn_end) == self.turn_end + self.separator
            for token in self.reserved:
                is_valid &= ~segment.contains(token)
            role = self.unescape(F.left(segment, role_end - 1))
            text = self.unescape(F.substr(segment, text_start, turn_end - text_start))
            return F.when(is_valid, _turn_struct(role, text))

        def parse_turns(segments: Column) -> Column:
            turn_segments = F.slice(segments, 2, F.array_size(segments))
            return F.when(segments[0] == "", F.transform(turn_segments, parse_turn))

        return _let(F.split(formatted, re.escape(self.turn_start)), parse_turns)

    def escape(self, role: Column, text: Column) -> Column:
        """Return the turn with the minimum escaping needed to round-trip.

        The levels are no escaping, whole control tokens, and every character that could start a
        control token or a character reference. The last level is always unambiguous.
        """
        fields = ((role, self._role_controls), (text, self._text_controls))
        source = _turn_struct(role, text)
        minimal = _turn_struct(
            *(_escape_strings(content, tokens) for content, tokens in fields)
        )
        strict = _turn_struct(
            *(
                _escape_strings(content, _chars_to_escape(tokens))
                for content, tokens in fields
            )
        )

        def round_trips(turn: Column) -> Column:
            return self.parse(self.render(turn["role"], turn["text"])) == F.array(
                source
            )

        return (
            F.when(round_trips(source), source)
            .when(round_trips(minimal), minimal)
            .otherwise(strict)
        )

    def unescape(self, content: Column) -> Column:
        """Unescape a turn's role or text."""
        for character in reversed(_chars_to_escape(self._role_controls)):
            content = F.replace(
                content, F.lit(_escape_first_char(character)), F.lit(character)
            )
        return content

    @property
    def _text_controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)

    @property
    def _role_controls(self) -> tuple[str, ...]:
        return (*self._text_controls, self.role_end)


def format_conversations(
    conversations_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int | None = None,
) -> DataFrame:
    """Return the `formatted` text, `loss_spans` and `round_trips` flag for each `conv_id`.

    A loss span covers the text of a turn whose role is in `trained_roles`. It has a zero-based
    `start` and a `length` in code points, plus `byte_start` and `byte_length` in UTF-8 bytes.
    `round_trips` is true if the full text parses back into the source turns, and `escaped_turns`
    counts the turns that needed escaping.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null id form one conversation. Turns are
    escaped before the shuffle; only the concatenation of a conversation runs in a single task.

    Set `part_turns` if a conversation may be too large for one task. The output then has one row
    per `part`, `floor(turn / part_turns)`, with spans relative to the start of the part.
    Concatenating the parts in order (nulls last) gives the full conversation.
    """
    role, text = sanitize_text("role"), sanitize_text()
    escaped_df = conversations_df.select(
        "conv_id",
        "turn",
        role.isin(*trained_roles).alias("is_trained"),
        F.xxhash64(role, text).alias("source_hash"),
        template.escape(role, text).alias("escaped"),
    ).select("conv_id", "turn", "is_trained", "source_hash", "escaped.*")
    group_keys = ["conv_id"]
    if part_turns:
        escaped_df = escaped_df.withColumn("part", F.floor(F.col("turn") / part_turns))
        group_keys.append("part")

    role, text = F.col("role"), F.col("text")
    turn_window = Window.partitionBy(group_keys).orderBy(
        F.asc_nulls_last("turn"), role, text
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)

    def build_span_columns(
        length_fn: Callable[[Column], Column], prefix: str
    ) -> list[Column]:
        suffix_length = length_fn(F.lit(template.turn_end + template.separator))
        start = (
            F.sum(length_fn(template.render(role, text))).over(cumulative_window)
            - suffix_length
            - length_fn(text)
        )
        return [
            start.alias(f"{prefix}start"),
            length_fn(text).cast("long").alias(f"{prefix}length"),
        ]

    span = F.struct(
        *build_span_columns(F.length, ""), *build_span_columns(F.octet_length, "byte_")
    )
    rendered = template.render(role, text).alias("rendered")
    turns = F.collect_list(F.struct("place", "is_trained", "source_hash", rendered))
    was_escaped = F.xxhash64(role, text) != F.col("source_hash")
    formatted_df = (
        escaped_df.withColumn("place", span)
        .groupBy(group_keys)
        .agg(
            F.sort_array(turns).alias("turns"),
            F.count_if(was_escaped).alias("escaped_turns"),
        )
        .withColumn("formatted", F.array_join("turns.rendered", ""))
    )
    parsed_hashes = F.transform(
        template.parse(F.col("formatted")),
        lambda turn: F.xxhash64(turn["role"], turn["text"]),
    )
    return formatted_df.select(
        *group_keys,
        "formatted",
        F.filter("turns", lambda turn: turn["is_trained"])["place"].alias("loss_spans"),
        parsed_hashes.eqNullSafe(F.col("turns.source_hash")).alias("round_trips"),
        "escaped_turns",
    )


def loss_texts(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract the unescaped text of each loss span."""

    def extract_text(data: Column, span: Column) -> Column:
        span_bytes = F.substring(data, span["byte_start"] + 1, span["byte_length"])
        return template.unescape(span_bytes.cast("string"))

    return _let(
        formatted.cast("binary"),
        lambda data: F.transform(spans, lambda span: extract_text(data, span)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `body` references it."""
    return F.transform(F.array(value), body)[0]


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _chars_to_escape(control_tokens: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(["&", *(token[0] for token in control_tokens)]))


def _escape_first_char(text: str) -> str:
    return f"&#{ord(text[0])};{text[1:]}"


def _escape_strings(content: Column, strings: Sequence[str]) -> Column:
    """Escape occurrences of `strings` by replacing their first character with a reference."""
    for string in strings:
        content = F.replace(content, F.lit(string), F.lit(_escape_first_char(string)))
    return content
