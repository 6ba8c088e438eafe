"""Chat formatting over typed content parts, in built-in functions only.

A message is a list of text, image, audio and document parts. A visitor flattens each into escaped
text or a placeholder and says how many tokens it will expand to. A conversation then reads

    <s><|turn|>user<|says|>What is this? <|image|><|end|><|turn|>assistant<|says|>A cat.<|end|></s>

No text or role can forge a marker, and ``read_turns`` gives back exactly what went in.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringvault.llm.arrays import let, prefix_scan, total

PART_SCHEMA = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
BEGIN = "<s>"
FINISH = "</s>"
TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>"
SEGMENT_TURNS = 1024

# The entity that replaces the first character of a control string inside a text.
_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}
# This template's markers, those that common tokenizers reserve, and the entities themselves.
_CONTROL_STRINGS = ("<|", BEGIN, FINISH, "[INST]", "[/INST]", *_ENTITIES.values())


def escape(text: Column) -> Column:
    """Defuse control strings, and any beginning of one that the next part could complete."""
    for lead, entity in _ENTITIES.items():
        tails = [control[1:] for control in _CONTROL_STRINGS if control[0] == lead]
        cut_off = sorted(
            {re.escape(tail[:n]) + r"\z" for tail in tails for n in range(len(tail))}
        )
        ahead = "|".join([*map(re.escape, tails), *cut_off])
        text = F.regexp_replace(text, f"{re.escape(lead)}(?={ahead})", entity)
    return text


def unescape(text: Column) -> Column:
    for lead, entity in reversed(_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(lead))
    return text


def text_parts(text: Column) -> Column:
    """The ``parts`` of a message that is plain text."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Flattens one part. Set the rates, or override a method, to suit a model's encoders.

    An attachment of unknown size counts as one patch, second or page. A part of unknown or null
    type is read as text.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Text is estimated at one token per word and per mark."""
        text = F.coalesce(part["text"], F.lit(""))
        tokens = F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|\S"))
        return _make_piece(escape(text), tokens)

    def visit_image(self, part: Column) -> Column:
        across = _at_least_one(part["width"] / self.patch_pixels)
        down = _at_least_one(part["height"] / self.patch_pixels)
        return self.placeholder(part, across * down)

    def visit_audio(self, part: Column) -> Column:
        seconds = F.coalesce(part["seconds"], F.lit(1.0))
        return self.placeholder(part, _at_least_one(seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            part, _at_least_one(part["pages"]) * self.tokens_per_page
        )

    def placeholder(self, part: Column, tokens: Column) -> Column:
        return _make_piece(
            F.format_string("<|%s|>", part["type"]), tokens, part["type"], part["ref"]
        )


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor | None = None,
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PART_SCHEMA``).

    There is a row per ``conv_id`` and ``segment`` of ``segment_turns`` turn numbers, so an endless
    conversation is spread over tasks and loses nothing. It holds the ``formatted`` text,
    ``n_turns``, the ``loss_spans`` of the trained role's texts, the ``attachments`` (type, ref,
    start, tokens) in the order of their placeholders, and ``expanded_tokens``, in which a marker
    counts one. Positions are code points from 0, ends exclusive.

    Turns are ordered by number, then role, then content; those without a number form a last
    segment, numbered null. Repeated rows are repeated turns. A null role, text or list of parts
    is empty, and rows without ``conv_id`` are one conversation. Other columns are ignored, and no
    rows give no rows.
    """
    visitor = visitor or PartVisitor()
    role = F.coalesce("role", F.lit(""))
    turn = F.struct(
        "turn",
        role.alias("role"),
        F.transform(F.coalesce("parts", F.array()), visitor.visit).alias("pieces"),
    )
    segment = F.floor(F.col("turn") / segment_turns).alias("segment")
    segments = (
        messages.select("conv_id", segment, turn.alias("flattened"))
        .groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list("flattened")).alias("turns"))
    )
    body = F.flatten(F.transform("turns", lambda turn: _wrap_turn(turn, trained_role)))
    pieces = F.concat(
        _make_markup(F.lit(BEGIN), 1), body, _make_markup(F.lit(FINISH), 1)
    )
    laid_out = segments.select(
        "conv_id",
        "segment",
        F.size("turns").cast("long").alias("n_turns"),
        let(pieces, _with_offsets).alias("pieces"),
    )
    return laid_out.select(
        "conv_id",
        "segment",
        "n_turns",
        F.array_join("pieces.text", "").alias("formatted"),
        _select_fields(
            F.filter("pieces", lambda p: p["trained"]), "start", "end"
        ).alias("loss_spans"),
        _select_fields(
            F.filter("pieces", lambda p: p["type"].isNotNull()),
            "type",
            "ref",
            "start",
            "tokens",
        ).alias("attachments"),
        total(F.col("pieces.tokens")).alias("expanded_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted text; placeholders stay as they are."""

    def parsed(turn: Column) -> Column:
        spoken = F.substring_index(turn, END, 1)
        return F.struct(
            unescape(F.substring_index(spoken, SAYS, 1)).alias("role"),
            unescape(F.substring_index(spoken, SAYS, -1)).alias("text"),
        )

    return F.transform(
        F.filter(F.split(formatted, re.escape(TURN)), lambda _, at: at > 0), parsed
    )


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped and in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _at_least_one(amount: Column) -> Column:
    return F.greatest(F.ceil(amount).try_cast("int"), F.lit(1)).cast("long")


def _make_piece(
    text: Column, tokens: Column, kind: Column | None = None, ref: Column | None = None
) -> Column:
    return F.struct(
        text.alias("text"),
        tokens.cast("long").alias("tokens"),
        F.lit(kind).cast("string").alias("type"),
        F.lit(ref).cast("string").alias("ref"),
    )


def _make_markup(text: Column, tokens: int) -> Column:
    return F.array(_make_piece(text, F.lit(tokens)).withField("trained", F.lit(False)))


def _wrap_turn(turn: Column, trained_role: str) -> Column:
    content = F.transform(
        turn["pieces"],
        lambda p: p.withField(
            "trained", (turn["role"] == trained_role) & p["type"].isNull()
        ),
    )
    header = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(SAYS))
    return F.concat(_make_markup(header, 3), content, _make_markup(F.lit(END), 1))


def _with_offsets(pieces: Column) -> Column:
    ends = prefix_scan(F.transform(pieces, lambda piece: F.length(piece["text"])))
    return F.zip_with(
        pieces,
        ends,
        lambda p, end: p.withField("start", end - F.length(p["text"])).withField(
            "end", end
        ),
    )


def _select_fields(structs: Column, *names: str) -> Column:
    return F.transform(
        structs, lambda one: F.struct(*(one[name].alias(name) for name in names))
    )
