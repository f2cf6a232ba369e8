"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamlab.llm.arrays import let, split_after
from loamlab.llm.steps import checkpoint_step

SEGMENT_TURNS = 1024
_CONTROL_STRING = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each message as `start role body text end`, with `joint` separating merged turns.

    Within roles and texts, these four delimiters and the `reserved` strings are escaped with a backslash after the
    opening bracket, even if they already have backslashes there. Other text is unchanged, and escaping is reversible.
    """

    start: str = "<s>"
    body: str = "<|text|>"
    joint: str = "<|more|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.control_strings
        if len(set(controls)) < len(controls) or not all(
            map(_CONTROL_STRING.fullmatch, controls)
        ):
            raise ValueError(
                "Control strings must differ, and each must be a name in one pair of <> or []."
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The delimiters and reserved strings that must not appear unescaped in a text."""
        return self.start, self.body, self.joint, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape every control string in `text`."""
        return F.regexp_replace(text, f"({self._openings})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by `escape`."""
        return F.regexp_replace(text, rf"({self._openings})\\", "$1")

    @property
    def _openings(self) -> str:
        return "|".join(
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self.control_strings
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`, merging consecutive same-role turns into one message.

    Returns `conv_id`, `segment`, `n_messages`, the `formatted` text and `loss_spans`: the zero-based `start` and the
    `length`, in code points, of each text from a trained role. To bound group size, conversations are split into one
    row per `segment_turns` turn numbers; typical conversations fit in segment 0. A message can span segments and is
    counted in the one where it starts, so concatenating the segments in order gives the full text.

    A null role or text is treated as empty, null turn numbers sort last in segment 0, and ties are broken by role and
    text. Duplicate rows are kept, and rows with a null `conv_id` form one conversation. Other columns are ignored, and
    empty input returns no rows.
    """
    return _format_segments(
        turns, _adjacent_roles(turns, segment_turns), template, segment_turns
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse formatted text into each turn's original `role` and `text`, reversing the merging and escaping.

    When a segment is parsed on its own, turns of a message that started in an earlier segment have a null role.
    """

    def parse_message(parts: Column) -> Column:
        role = template.unescape(F.get(parts, F.size(parts) - 2))
        texts = F.split(F.element_at(parts, -1), separator)
        return F.transform(
            texts,
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    start, body, separator, end = map(
        re.escape, (template.start, template.body, template.joint, template.end)
    )
    messages = F.regexp_extract_all(
        formatted, F.lit(rf"(?s)(?:{start}|\A{separator})(.*?)(?:{end}|\z)")
    )
    return F.flatten(
        F.transform(
            messages, lambda message: let(F.split(message, body), parse_message)
        )
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Unescape the text of each loss span and concatenate the results without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: template.unescape(
            formatted.substr(span["start"] + 1, span["length"])
        ),
    )
    return F.array_join(texts, "")


def audit_formatting(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format the conversations, parse the output back, and compute checksums for reconciliation with the source.

    Returns per `conv_id`: `n_turns`, `turns_sha256` (of role, line feed, text, line feed per turn), `loss_chars` and
    `loss_sha256` of the text in the loss spans, `formatted_chars` and `n_messages`. Partial SHA-256 digests cannot be
    merged, so this is the only step that collects all segments of a long conversation into one row.
    """
    adjacent_roles = _adjacent_roles(turns, segment_turns)
    loss_text = extract_loss_text(
        F.col("formatted"), F.col("loss_spans"), template
    ).alias("loss")
    segments = _format_segments(turns, adjacent_roles, template, segment_turns).select(
        "conv_id",
        F.struct("segment", "n_messages", "formatted", loss_text).alias("part"),
    )
    long_conv_ids = adjacent_roles.where("role_before IS NULL").select(
        F.col("conv_id").alias("long_id")
    )
    join_cond = F.expr("conv_id <=> long_id")
    single_segment = segments.join(long_conv_ids, join_cond, "anti").select(
        "conv_id", F.array("part").alias("parts")
    )
    merged = (
        segments.join(long_conv_ids, join_cond, "semi")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("part")))
    )
    conversations = single_segment.union(merged).withColumn(
        "formatted", F.array_join("parts.formatted", "")
    )
    return conversations.withColumn(
        "turns", parse_turns(F.col("formatted"), template)
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(array_join(parts.loss, ''))) AS loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "aggregate(parts.n_messages, 0L, (n, more) -> n + more) AS n_messages",
    )


def _segment_index(segment_turns: int) -> Column:
    """Compute each turn's segment index. Null turn numbers and negative ones close to 0 map to segment 0."""
    return F.coalesce(F.expr(f"bigint(turn) DIV {segment_turns:d}"), F.lit(0))


def _assign_segments(turns: DataFrame, segment_turns: int, *fields: str) -> DataFrame:
    """Select `conv_id`, `segment`, and a `turn` struct that holds `fields` and sorts in turn order."""
    field_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in fields
    ]
    turn = F.struct(F.isnull("turn").alias("is_unnumbered"), "turn", *field_cols)
    return turns.select(
        "conv_id", _segment_index(segment_turns).alias("segment"), turn.alias("turn")
    )


def _adjacent_roles(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Find `role_before` and `role_after` for each segment of multi-segment conversations, without reading `text`."""
    boundary_roles = (
        _assign_segments(turns, segment_turns, "role")
        .groupBy("conv_id", "segment")
        .agg(
            F.min("turn")["role"].alias("first_role"),
            F.max("turn")["role"].alias("last_role"),
        )
    )
    window = Window.partitionBy("conv_id").orderBy("segment")
    prev_role = F.lag("last_role").over(window)
    next_role = F.lead("first_role").over(window)
    roles = boundary_roles.select(
        "conv_id",
        "segment",
        prev_role.alias("role_before"),
        next_role.alias("role_after"),
    )
    return checkpoint_step(
        roles.where("role_before IS NOT NULL OR role_after IS NOT NULL")
    )


def _format_segments(
    turns: DataFrame,
    adjacent_roles: DataFrame,
    template: ChatTemplate,
    segment_turns: int,
) -> DataFrame:
    """Format each segment. `adjacent_roles` is unioned rather than joined, so the text is shuffled only once."""
    role_cols = dict.fromkeys(("role_before", "role_after"), F.lit(None).cast("string"))
    segmented = _assign_segments(turns, segment_turns, "role", "text").withColumns(
        role_cols
    )
    if not adjacent_roles.isEmpty():
        segmented = segmented.unionByName(adjacent_roles, allowMissingColumns=True)
    grouped = segmented.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        *[F.max(name).alias(name) for name in role_cols],
    )
    messages = split_after(
        F.col("turns"), lambda turn, next_turn: turn["role"] != next_turn["role"]
    )

    def render_message(message: Column, index: Column) -> Column:
        role = message[0]["role"]
        starts_earlier = (index == 0) & role.eqNullSafe(F.col("role_before"))
        ends_later = (index == F.size("messages") - 1) & role.eqNullSafe(
            F.col("role_after")
        )
        return _render_turns(message, starts_earlier, ends_later, template)

    rendered_turns = F.flatten(F.transform("messages", render_message))
    return (
        grouped.withColumn("messages", messages)
        .withColumn("pieces", rendered_turns)
        .select(
            "conv_id",
            "segment",
            F.expr(
                "size(messages) - bigint(messages[0][0].role <=> role_before)"
            ).alias("n_messages"),
            F.expr(
                "array_join(transform(pieces, p -> concat(p.before, p.text, p.after)), '')"
            ).alias("formatted"),
            _loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def _render_turns(
    message: Column, starts_earlier: Column, ends_later: Column, template: ChatTemplate
) -> Column:
    """Render each turn of a message as a struct with its escaped `text` and the markup `before` and `after` it."""

    def render_turn(turn: Column, index: Column) -> Column:
        header = F.concat(
            F.lit(template.start), template.escape(turn["role"]), F.lit(template.body)
        )
        return F.struct(
            F.when((index == 0) & ~starts_earlier, header)
            .otherwise(template.joint)
            .alias("before"),
            template.escape(turn["text"]).alias("text"),
            F.when((index == F.size(message) - 1) & ~ends_later, template.end)
            .otherwise("")
            .alias("after"),
            turn["role"].isin(*template.trained_roles).alias("is_trained"),
        )

    return F.transform(message, render_turn)


def _loss_spans(rendered_turns: Column) -> Column:
    def accumulate(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["before"])
        length = F.length(turn["text"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(turn["is_trained"], appended).otherwise(acc["spans"])
        return F.struct(
            (start + length + F.length(turn["after"])).alias("chars"),
            spans.alias("spans"),
        )

    initial = F.struct(
        F.lit(0).alias("chars"),
        F.array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    return F.aggregate(rendered_turns, initial, accumulate, lambda acc: acc["spans"])
