"""Flatten conversations with typed content parts into training text.

A turn is rendered as ``<turn><role>user</role>...</turn>`` followed by a newline. Parts are written in order:
text is copied, and each image, audio or document becomes a placeholder such as ``<image>``.

Control strings in the input are escaped by inserting a backslash after the ``<``. The control string
then no longer occurs even as a substring, so no tokenizer can misinterpret it, and replacing every ``<\\``
with ``<`` restores the original text.
"""

import hashlib
import math
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, length, lit, struct

from callweave.llm.segments import SegmentSize, split_large_conversations
from callweave.llm.tasks import map_rows
from callweave.operators.ranking import sort_keys

# Matches a "<" that starts a control string or escape sequence, or could once the next part is appended.
_NEEDS_ESCAPE = re.compile(
    r"<(?=/?(?:turn|role|image|audio|document)>|\\|/?[a-z]{0,8}\Z)"
)
_TURN = re.compile(r"<turn><role>(.*?)</role>(.*?)</turn>\n", re.DOTALL)
_SEGMENT_SCHEMA = (
    "segment long, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<type: string, uri: string, turn: int, start: long, tokens: long>>, "
    "attachment_tokens long"
)
_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "attachment_uris array<string>, attachment_tokens long"
)


@dataclass(frozen=True)
class Template:
    """Configures which roles contribute to the loss and how many tokens each placeholder expands to."""

    loss_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256


def text_parts(text: Column) -> Column:
    """Wrap a plain-text message in an array containing a single text part."""
    return array(
        struct(lit("text").alias("type"), coalesce(text, lit("")).alias("text"))
    )


def format_conversations(
    messages_df: DataFrame,
    template: Template = Template(),
    *,
    cut: SegmentSize | None = None,
) -> DataFrame:
    """Flatten ``messages_df`` (``conv_id``, ``turn``, ``role``, ``parts``) into one text per conversation.

    A part is a struct with a ``type`` and type-specific fields: ``text``; or a ``uri`` with
    ``width`` and ``height`` (image), ``seconds`` (audio) or ``pages`` (document). A missing size
    defaults to one patch, second or page. A part of unknown type contributes its text, if any.

    Returns ``conv_id``, ``segment``, ``n_turns``, ``text``, ``loss_spans`` (code point ranges of the
    text parts from ``template.loss_roles``), ``attachments`` (type, uri, turn, offset and token count of
    each placeholder, in order), the total ``attachment_tokens``, and ``whole``. If ``cut`` is set,
    conversations exceeding its turn or character limit are split at turn boundaries and formatted in
    parallel. They span multiple rows, ordered by ``segment``, and only these rows have ``whole`` set to
    false. Turn numbers are used only for ordering.

    Every input row is a turn, including duplicates. Ties are broken by role and content, and null
    turn numbers sort last. A null role, text or part list is treated as empty, and null ids form one
    conversation. Other columns are ignored.
    """
    role = coalesce("role", lit("")).alias("role")
    order_by = sort_keys(["turn", "role", "parts"])
    turns_df = messages_df.select("conv_id", col("turn").cast("long"), role, "parts")
    char_count = length(col("parts").cast("string"))
    small_df, segmented_df = (
        split_large_conversations(turns_df, order_by, char_count, cut)
        if cut
        else (turns_df, None)
    )

    def format_segments(rows: DataFrame, *, whole: bool) -> DataFrame:
        sorted_df = rows.repartition("conv_id", "segment").sortWithinPartitions(
            "conv_id", "segment", *order_by
        )
        input_df = sorted_df.select("conv_id", "segment", "role", "parts")
        schema = f"conv_id {input_df.dtypes[0][1]}, {_SEGMENT_SCHEMA}"
        return map_rows(
            input_df, partial(_flatten_segments, template=template), schema
        ).withColumn("whole", lit(whole))

    formatted_df = format_segments(small_df.withColumn("segment", lit(0)), whole=True)
    return (
        formatted_df
        if segmented_df is None
        else formatted_df.union(format_segments(segmented_df, whole=False))
    )


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and digests for validation against the source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline, content, newline for
    each turn), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans),
    ``formatted_chars``, ``attachment_uris`` and ``attachment_tokens``. With no loss spans, ``loss_sha256``
    is the hash of the empty string. Null ids form one conversation, and empty input gives empty output.

    Unsplit conversations are not reshuffled. Hashing is sequential, so a single task streams all segments
    of a split conversation.
    """
    input_cols = ["conv_id", "text", "loss_spans", "attachments"]
    unsplit_df = formatted_df.filter("whole").select(input_cols)
    segments_df = (
        formatted_df.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    schema = f"conv_id {unsplit_df.dtypes[0][1]}, {_DIGEST_SCHEMA}"
    return map_rows(unsplit_df, _compute_digests, schema).union(
        map_rows(segments_df.select(input_cols), _compute_digests, schema)
    )


def escape(text: str) -> str:
    """Escape the control strings in ``text``."""
    return _NEEDS_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return text.replace("<\\", "<")


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse formatted text into one ``(role, content)`` pair per turn."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN.findall(formatted_text)
    ]


class PartVisitor(ABC):
    """Dispatches each content part to the handler for its type."""

    def visit(self, part: dict) -> None:
        """Call the handler for the part's type; unknown types are treated as text."""
        handlers = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        handlers.get(part.get("type"), self.visit_text)(part)

    @abstractmethod
    def visit_text(self, part: dict) -> None:
        """Handle a text part."""

    @abstractmethod
    def visit_image(self, part: dict) -> None:
        """Handle an image part."""

    @abstractmethod
    def visit_audio(self, part: dict) -> None:
        """Handle an audio part."""

    @abstractmethod
    def visit_document(self, part: dict) -> None:
        """Handle a document part."""


class _Flattener(PartVisitor):
    """Builds the text, loss spans and attachments of one segment."""

    def __init__(self, template: Template):
        self._template = template
        self._pieces = []
        self._loss_spans = []
        self._attachments = []
        self._learned = False
        self.turns = self.length = 0

    def add_turn(self, role: str, parts: list[dict | None] | None) -> None:
        self._learned = role in self._template.loss_roles
        self._write(f"<turn><role>{escape(role)}</role>")
        for part in filter(None, parts or ()):
            self.visit(part)
        self._write("</turn>\n")
        self.turns += 1

    def result(self) -> tuple:
        attachment_tokens = sum(
            attachment["tokens"] for attachment in self._attachments
        )
        return (
            self.turns,
            "".join(self._pieces),
            self._loss_spans,
            self._attachments,
            attachment_tokens,
        )

    def visit_text(self, part: dict) -> None:
        start = self.length
        self._write(escape(part.get("text") or ""))
        if self._learned and self.length > start:
            self._loss_spans.append({"start": start, "end": self.length})

    def visit_image(self, part: dict) -> None:
        patch_size = self._template.patch_pixels
        n_cols, n_rows = (
            math.ceil(_get_part_size(part, dim, patch_size) / patch_size)
            for dim in ("width", "height")
        )
        self._attach(part, n_cols * n_rows)

    def visit_audio(self, part: dict) -> None:
        self._attach(
            part,
            math.ceil(
                _get_part_size(part, "seconds", 1) * self._template.tokens_per_second
            ),
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            part,
            math.ceil(_get_part_size(part, "pages", 1))
            * self._template.tokens_per_page,
        )

    def _attach(self, part: dict, n_tokens: int) -> None:
        position = {"turn": self.turns, "start": self.length}
        self._attachments.append(
            {
                "type": part["type"],
                "uri": part.get("uri"),
                **position,
                "tokens": n_tokens,
            }
        )
        self._write(f"<{part['type']}>")

    def _write(self, fragment: str) -> None:
        self._pieces.append(fragment)
        self.length += len(fragment)


def _get_part_size(part: dict, field: str, default: int) -> float:
    value = part.get(field) or 0
    return value if 0 < value < 2**31 else default


def _flatten_segments(rows: Iterator[tuple], template: Template) -> Iterator[tuple]:
    for segment_key, turns in groupby(rows, itemgetter(0, 1)):
        flattener = _Flattener(template)
        for _, _, role, parts in turns:
            flattener.add_turn(role, parts)
        yield *segment_key, *flattener.result()


def _compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, segments in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        uris = []
        n_turns = loss_chars = formatted_chars = attachment_tokens = 0
        for _, text, loss_spans, attachments in segments:
            turns = parse_turns(text)
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in loss_spans
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
            uris += [attachment["uri"] for attachment in attachments]
            attachment_tokens += sum(attachment["tokens"] for attachment in attachments)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, uris, attachment_tokens
