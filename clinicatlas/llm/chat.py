"""Format conversations of typed content parts as training text, with loss masks and attachment references."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.llm.frames import sanitize_text
from clinicatlas.operators.sequences import with_preceding_aggregates

# A part has a ``type`` and those other fields that its type uses.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
# One row of output holds at most this many turns, so that no conversation has to fit into memory.
SECTION_TURNS = 256


@dataclass(frozen=True)
class ChatTemplate:
    r"""The control strings that mark turns and attachments.

    Inside a text, a control string is broken by a backslash after its first character: ``</s>`` becomes ``<\/s>``, and
    ``<\/s>`` becomes ``<\\/s>``. Nothing else changes, and the step can be undone.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    # Any other role is spelled out between the first two, and its turn ends with the third.
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")
    placeholders: Mapping[str, str] = field(
        default_factory=lambda: {
            "image": "[IMG]",
            "audio": "[AUDIO]",
            "document": "[DOC]",
        }
    )

    def __post_init__(self):
        controls = self.controls
        forbidden = {"\\", *(control[:1] for control in controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and no other's start inside it."
            )

    @property
    def controls(self) -> list[str]:
        markers = [marker for pair in self.roles.values() for marker in pair]
        return [self.begin, *markers, *self.other_role, *self.placeholders.values()]

    def _breaks(self) -> str:
        """A pattern for the first character of a control string, broken or not."""
        firsts = "".join(sorted({re.escape(control[0]) for control in self.controls}))
        rests = (
            rf"(?<={re.escape(control[0])})\\*{re.escape(control[1:])}"
            for control in self.controls
        )
        return f"([{firsts}])(?={'|'.join(rests)})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(sanitize_text(text), self._breaks(), r"$1\\")

    def unescape(self, text: str) -> str:
        return re.sub(self._breaks() + r"\\", r"\1", text) if "\\" in text else text

    def markers(self, role: Column) -> tuple[Column, Column]:
        """What stands before and after a turn."""
        before, after, end = map(F.lit, self.other_role)
        opening = F.concat(before, self.escape(role), after)
        closing = end
        for name, pair in self.roles.items():
            opening = F.when(role == name, pair[0]).otherwise(opening)
            closing = F.when(role == name, pair[1]).otherwise(closing)
        return opening, closing

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """The role and text of each turn in a formatted text. Attachments stay placeholders."""
        at = len(self.begin) if formatted.startswith(self.begin) else 0
        while at < len(formatted):
            role = next(
                (
                    name
                    for name, pair in self.roles.items()
                    if formatted.startswith(pair[0], at)
                ),
                None,
            )
            if role is None:
                before, opening, closing = self.other_role
                start, at = at + len(before), formatted.index(opening, at)
                role = self.unescape(formatted[start:at])
            else:
                opening, closing = self.roles[role]
            end = formatted.index(closing, at + len(opening))
            yield role, self.unescape(formatted[at + len(opening) : end])
            at = end + len(closing)


def content_part(kind: str, **values: Column) -> Column:
    """A part of the type ``kind``, such as ``content_part("text", text=F.col("message"))``."""
    values = {"type": F.lit(kind), **values}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(ddl).alias(name)
            for name, ddl in PART_FIELDS.items()
        )
    )


def _make_segment(
    kind: str, text: Column, uri: Column | None = None, tokens: Column | None = None
) -> Column:
    uri = F.lit(uri).cast("string")
    tokens = F.lit(tokens).try_cast("bigint")
    return F.struct(
        F.lit(kind).alias("type"),
        text.alias("text"),
        uri.alias("uri"),
        tokens.alias("tokens"),
    )


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


@dataclass(frozen=True)
class PartVisitor:
    """Flattens one part into a piece of the formatted text. Override a ``visit_`` method to suit another model.

    An attachment becomes one placeholder, which the model's encoder expands to ``tokens`` tokens. A size that is
    missing or not positive counts as one patch, frame or page.
    """

    template: ChatTemplate = field(default_factory=ChatTemplate)
    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """A part without a type is text, and one of an unknown type is a document."""
        return (
            F.when(_is_text(part), self.visit_text(part))
            .when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _make_segment("text", self.template.escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        across, down = (
            self._units(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return self.attachment("image", part, across * down)

    def visit_audio(self, part: Column) -> Column:
        return self.attachment(
            "audio", part, self._units(part["seconds"] * self.audio_tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.attachment(
            "document", part, self._units(part["pages"]) * self.tokens_per_page
        )

    def attachment(self, kind: str, part: Column, tokens: Column) -> Column:
        return _make_segment(
            kind, F.lit(self.template.placeholders[kind]), part["uri"], tokens
        )

    @staticmethod
    def _units(amount: Column) -> Column:
        return F.greatest(F.ceil(amount).try_cast("int"), F.lit(1)).cast("bigint")


def _merge_adjacent_texts(parts: Column) -> Column:
    """Merge neighbouring texts, which might spell a control string between them."""

    def is_text_at(place: Column) -> Column:
        return place.between(0, F.size(parts) - 1) & _is_text(F.get(parts, place))

    def run_ends(step: int) -> Column:
        places = F.transform(parts, lambda _, place: place)
        return F.filter(
            places, lambda place: ~(is_text_at(place) & is_text_at(place + step))
        )

    def joined(first: Column, last: Column) -> Column:
        texts = F.transform(F.sequence(first, last), lambda place: parts[place]["text"])
        return F.when(first == last, parts[first]).otherwise(
            content_part("text", text=F.array_join(texts, ""))
        )

    return F.zip_with(run_ends(-1), run_ends(1), joined)


def _prefix_sums(numbers: Column) -> Column:
    """Each number plus all before it, in rounds that double their reach (Hillis and Steele, 1986)."""

    def add_earlier(totals: Column, number: Column) -> Column:
        reach = F.pow(2, number).cast("int")
        return F.transform(
            totals,
            lambda total, place: total
            + F.coalesce(F.get(totals, place - reach), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers)))), numbers, add_earlier
    )


def _normalize_part_fields(turns: DataFrame) -> Column:
    """The parts with exactly the ``PART_FIELDS``, whichever of them the input has."""
    given = turns.schema["parts"].dataType.elementType.names

    def complete(part: Column) -> Column:
        values = {
            name: part[name] if name in given else F.lit(None) for name in PART_FIELDS
        }
        return F.struct(
            *(values[name].cast(ddl).alias(name) for name, ddl in PART_FIELDS.items())
        )

    return F.coalesce(F.transform("parts", complete), F.array())


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    *,
    learn_from: str = "assistant",
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``, all in native expressions.

    The result has a row per ``conv_id`` and ``section``, counted from 0; only a conversation of more than
    ``section_turns`` turns has several, whose texts join to the whole. A row has ``n_turns``, the ``text``, the
    ``loss_spans`` (start, end) that cover just the texts of the role ``learn_from``, the ``attachments`` (type, uri,
    start, tokens) in the order of their placeholders, and their sum of ``attachment_tokens``. Positions count code
    points from 0.

    Every row is a turn, repeated ones too. Turns go by number, null last, and ties by role and parts. A null role,
    text or list of parts is empty. Rows without a ``conv_id`` are one conversation. No text or list of parts is cut,
    however long. Other columns are ignored, and an empty input gives no rows.
    """
    turns = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        _normalize_part_fields(turns).alias("parts"),
    )
    turns = turns.withColumn("parts", _merge_adjacent_texts(F.col("parts")))
    turns = with_preceding_aggregates(
        turns,
        ["conv_id"],
        ["unnumbered", "turn", "role", "parts"],
        counts={"place": F.lit(True)},
    )

    opening, closing = visitor.template.markers(F.col("role"))
    opening = F.concat(
        F.when(F.col("place") == 0, visitor.template.begin).otherwise(""), opening
    )
    body = F.transform("parts", lambda part: visitor.visit(part))
    pieces = F.concat(
        F.array(_make_segment("marker", opening)),
        body,
        F.array(_make_segment("marker", closing)),
    )
    learned = F.col("role") == learn_from
    pieces = F.transform(
        pieces,
        lambda piece: piece.withField("loss", learned & (piece["type"] == "text")),
    )

    sections = turns.groupBy(
        "conv_id", F.expr(f"place div {section_turns}").alias("section")
    ).agg(
        F.count("*").alias("n_turns"),
        F.flatten(
            F.sort_array(F.collect_list(F.struct("place", pieces.alias("pieces"))))[
                "pieces"
            ]
        ).alias("pieces"),
    )
    sections = sections.withColumn(
        "ends", _prefix_sums(F.expr("transform(pieces, p -> length(p.text))"))
    )
    place = "struct(p.type, p.uri, p.tokens, p.loss, reached - length(p.text) AS start, reached AS end)"
    placed = sections.withColumn(
        "placed", F.expr(f"zip_with(pieces, ends, (p, reached) -> {place})")
    )
    return placed.selectExpr(
        "conv_id",
        "section",
        "n_turns",
        "array_join(pieces.text, '') AS text",
        "transform(filter(placed, p -> p.loss AND p.end > p.start), p -> struct(p.start, p.end)) AS loss_spans",
        "transform(filter(placed, p -> p.type NOT IN ('text', 'marker')),"
        " p -> struct(p.type, p.uri, p.start, p.tokens)) AS attachments",
        "aggregate(placed, 0L, (total, p) -> total + coalesce(p.tokens, 0)) AS attachment_tokens",
    )
