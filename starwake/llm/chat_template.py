"""Format canonical turns as training text with a loss mask, and parse that text back into turns.

Texts are escaped to prevent turn injection: a backslash is inserted after the first character of
every special token, and existing backslashes are doubled. Removing each escape backslash restores
the original text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.llm.batches import iter_nested_values
from starwake.llm.chat_layouts import LAYOUTS, TURNS, Layout, normalize_chats
from starwake.llm.rows import with_struct_fields

_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class Template:
    """Renders each turn as `opening`, role, `divider`, text, `closing` and a newline.

    `reserved` lists additional special tokens to escape. The loss mask selects the texts of
    `trained_role` for training, including their `closing` if `train_on_closing` is set.
    """

    opening: str = "<|turn|>"
    divider: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"
    train_on_closing: bool = False

    def __post_init__(self) -> None:
        markers = (self.opening, self.divider, self.closing)
        if any(len(token) < 2 or "\\" in token for token in (*markers, *self.reserved)):
            raise ValueError(
                "Control strings need two characters or more, and no backslash"
            )
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError("No marker may hold a marker's first character further in")
        special_tokens = (*markers, *self.reserved, "\\")
        # Starting each alternative with a literal lets the regex engine skip all other characters.
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        object.__setattr__(self, "_risky", re.compile("|".join(patterns)))
        object.__setattr__(self, "_initials", {token[0] for token in special_tokens})

    def render(self, turns: Iterable[dict]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and its loss spans as [start, end) code point ranges."""
        rendered_turns, spans, offset = [], [], 0
        for turn in turns:
            role = self._escaped(turn["role"])
            text = self._escaped(turn["text"])
            header = self.opening + role + self.divider
            if turn["role"] == self.trained_role:
                start = offset + len(header)
                spans.append(
                    (
                        start,
                        start + len(text) + self.train_on_closing * len(self.closing),
                    )
                )
            rendered_turns.append(f"{header}{text}{self.closing}\n")
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse text produced by `render` into (role, text) turns."""
        turns = []
        position = 0
        terminator = f"{self.closing}\n"
        while (turn_start := formatted.find(self.opening, position)) >= 0:
            role_start = turn_start + len(self.opening)
            if (role_end := formatted.find(self.divider, role_start)) < 0:
                break
            text_start = role_end + len(self.divider)
            if (text_end := formatted.find(terminator, text_start)) < 0:
                break
            role = formatted[role_start:role_end]
            text = formatted[text_start:text_end]
            turns.append((unescape_text(role), unescape_text(text)))
            position = text_end + len(terminator)
        return turns

    def _escaped(self, text: str) -> str:
        for first_char in self._initials:
            if first_char in text:
                return self._risky.sub(r"\g<0>\\", text)
        return text


def unescape_text(text: str) -> str:
    """Remove escape backslashes to restore the original role or text."""
    return _ESCAPE_PATTERN.sub(r"\1", text) if "\\" in text else text


def format_chats(
    records_df: DataFrame,
    template: Template = Template(),
    layouts: tuple[Layout, ...] = LAYOUTS,
) -> DataFrame:
    """Apply `normalize_chats`, then add or replace the `formatted` and `loss_spans` columns.

    Both are null if `turns` is null, and empty if it is empty. Turns are never truncated or merged,
    so concatenating the formatted parts of a conversation in order gives its full formatted text.
    """

    @F.arrow_udf("formatted string, loss_spans array<struct<start: long, end: long>>")
    def render_batch(batch: pa.Array) -> pa.Array:
        rows = [
            (None, None) if turns is None else template.render(turns)
            for turns in iter_nested_values(batch)
        ]
        return pa.array(
            rows, pa.struct({"formatted": pa.string(), "loss_spans": _SPANS})
        )

    return with_struct_fields(
        normalize_chats(records_df, layouts), render_batch("turns")
    )


def parse_formatted_chats(
    chats_df: DataFrame, template: Template = Template()
) -> DataFrame:
    """Derive `turns` and `loss_text` (all loss span text) from `formatted` and `loss_spans`."""

    def parse_row(text: str | None, spans: Iterable[dict] | None) -> tuple:
        if text is None:
            return None, None
        spans = () if spans is None else spans
        loss_texts = (
            unescape_text(text[span["start"] : span["end"]]) for span in spans
        )
        return template.parse(text), "".join(loss_texts)

    @F.arrow_udf("turns array<struct<role: string, text: string>>, loss_text string")
    def parse_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [
            parse_row(text.as_py(), row_spans)
            for text, row_spans in zip(texts, iter_nested_values(spans))
        ]
        return pa.array(rows, pa.struct({"turns": TURNS, "loss_text": pa.string()}))

    return with_struct_fields(chats_df, parse_batch("formatted", "loss_spans"))
