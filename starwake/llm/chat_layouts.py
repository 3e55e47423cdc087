"""Normalize chat records with different layouts to canonical turns.

A record's fingerprint is a hash of its nested field paths, ignoring list indices. The fingerprint
selects a declarative `Layout`: each batch matches a new fingerprint against the layouts once and
caches the result for later records with that schema. Fingerprints are included in the output, so
grouping by them shows which schemas a dataset contains and which still lack a layout.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwake.llm.rows import text_or_empty, with_struct_fields

TURNS = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_CONVERTED_RECORD_TYPE = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": TURNS}
)


@dataclass(frozen=True)
class FieldMapping:
    """Maps the texts at `paths` to one turn with a fixed role, if any are present."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield at most one (role, text) turn, joining multiple texts with a blank line."""
        if texts := [
            _content_to_text(value)
            for path in self.paths
            for value in _get_path_values(record, path)
        ]:
            yield self.role, "\n\n".join(filter(None, texts))


@dataclass(frozen=True)
class MessageListMapping:
    """Maps each element of the list at `path` to a turn. `roles` optionally renames roles."""

    path: str
    role_field: str
    text_field: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield (role, text) for each message, using an empty string for a missing field."""
        for message in _get_path_values(record, self.path):
            role = _content_to_text(_get_path_values(message, self.role_field))
            yield self.roles.get(role, role), _content_to_text(
                _get_path_values(message, self.text_field)
            )


@dataclass(frozen=True)
class Layout:
    """Defines how to extract turns from records that contain every field path in `signature`."""

    name: str
    signature: tuple[str, ...]
    parts: tuple[FieldMapping | MessageListMapping, ...]


_SYSTEM_PROMPT_MAPPING = FieldMapping("system", ("system", "system_prompt"))

# Common layouts of public chat and instruction datasets. The first matching layout is used.
LAYOUTS = (
    Layout("turns", ("turns[]",), (MessageListMapping("turns[]", "role", "text"),)),
    Layout(
        "messages",
        ("messages[]",),
        (_SYSTEM_PROMPT_MAPPING, MessageListMapping("messages[]", "role", "content")),
    ),
    Layout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM_PROMPT_MAPPING,
            MessageListMapping(
                "conversations[]",
                "from",
                "value",
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    Layout(
        "request_log",
        ("request.messages[]", "response.choices[].message"),
        (
            MessageListMapping("request.messages[]", "role", "content"),
            MessageListMapping("response.choices[].message", "role", "content"),
        ),
    ),
    Layout(
        "instruction",
        ("instruction",),
        (
            _SYSTEM_PROMPT_MAPPING,
            FieldMapping("user", ("instruction", "input", "context")),
            FieldMapping("assistant", ("output", "response")),
        ),
    ),
    Layout(
        "prompt_messages",
        ("prompt[].role",),
        (
            MessageListMapping("prompt[]", "role", "content"),
            MessageListMapping("completion[]", "role", "content"),
        ),
    ),
    Layout(
        "prompt",
        ("prompt",),
        (
            _SYSTEM_PROMPT_MAPPING,
            FieldMapping("user", ("prompt",)),
            FieldMapping("assistant", ("completion", "response", "chosen")),
        ),
    ),
    Layout(
        "question",
        ("question",),
        (
            _SYSTEM_PROMPT_MAPPING,
            FieldMapping("user", ("question",)),
            FieldMapping("assistant", ("answer", "response")),
        ),
    ),
)


def normalize_chats(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add `fingerprint`, `layout` and `turns` (role, text) from the JSON or struct in `record`.

    Existing columns with these names are replaced and all others are preserved. Each row is
    converted independently, and none is dropped or truncated. If no layout matches, `layout` and
    `turns` are null. If the record is null, empty or invalid JSON, `fingerprint` is also null.
    Null fields are treated as missing.
    """

    @F.arrow_udf(
        "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
    )
    def convert_batch(batch: pa.Array) -> pa.Array:
        layout_cache: dict[str, Layout | None] = {}
        return pa.array(
            [_convert_record(raw.as_py(), layouts, layout_cache) for raw in batch],
            _CONVERTED_RECORD_TYPE,
        )

    is_nested = records_df.select("record").dtypes[0][1].startswith(("struct", "map"))
    record_json = F.to_json("record") if is_nested else F.col("record").cast("string")
    return with_struct_fields(records_df, convert_batch(record_json.cast("binary")))


def group_turns(df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate (conv_id, turn, role, text) rows into (conv_id, part, turns), ordered by `turn`.

    Long conversations are distributed across tasks by bucketing turn numbers, and returned in
    parts of at most `turns_per_part` turns, sortable by `part`. Null roles and texts become empty
    strings, null IDs form one conversation, and null turn numbers sort last. Rows with duplicate
    turn numbers are all kept, ordered by role and text. Other columns are ignored, and empty input
    produces empty output.
    """
    turn_number = F.col("turn").cast("long").alias("number")
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    bucket = F.coalesce(
        F.expr(f"CAST(turn AS LONG) DIV {turns_per_part}"), F.lit(2**63 - 1)
    )
    bucketed_df = df.select(
        "conv_id",
        bucket.alias("stretch"),
        F.struct(turn_number, role, text_or_empty()).alias("turn"),
    )
    # Null or duplicate turn numbers can make a bucket arbitrarily large, so split it again.
    row_index = (
        F.row_number().over(Window.partitionBy("conv_id", "stretch").orderBy("turn"))
        - 1
    )
    sorted_turns = F.sort_array(F.collect_list("turn"))
    turns = F.transform(sorted_turns, lambda turn: turn.dropFields("number"))
    return (
        bucketed_df.withColumn("piece", F.floor(row_index / turns_per_part))
        .groupBy("conv_id", "stretch", "piece")
        .agg(turns.alias("turns"))
        .select("conv_id", F.array("stretch", "piece").alias("part"), "turns")
    )


def field_paths(record: object) -> set[str]:
    """Return the paths of all non-null values, such as `messages[].role`."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        if value is not None:
            paths.add(path.removeprefix("."))
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            paths.add(f"{path}[]".removeprefix("."))
            stack += [(f"{path}[]", child) for child in value]
    return paths


def _convert_record(
    raw: bytes | None, layouts: Sequence[Layout], layout_cache: dict
) -> tuple:
    """Return a record's (fingerprint, layout, turns), caching the layout by fingerprint."""
    try:
        record = json.loads((raw or b"").decode(errors="replace"))
        paths = field_paths(record)
        fingerprint = blake2b(
            json.dumps(sorted(paths)).encode(), digest_size=8
        ).hexdigest()
        if fingerprint not in layout_cache:
            matches = (
                layout for layout in layouts if paths.issuperset(layout.signature)
            )
            layout_cache[fingerprint] = next(matches, None)
        if not (layout := layout_cache[fingerprint]):
            return fingerprint, None, None
        turns = [turn for mapping in layout.parts for turn in mapping.turns(record)]
        return fingerprint, layout.name, turns
    except (ValueError, RecursionError):
        return None, None, None


def _get_path_values(record: object, path: str) -> list:
    """Return the non-null values at `path`."""
    if path.isidentifier() and isinstance(record, dict):
        return [] if (value := record.get(path)) is None else [value]
    values = [record]
    for segment in path.split("."):
        values = [
            node.get(segment.removesuffix("[]"))
            for node in values
            if isinstance(node, dict)
        ]
        if segment.endswith("[]"):
            values = [
                child for node in values if isinstance(node, list) for child in node
            ]
    return [value for value in values if value is not None]


def _content_to_text(value: object) -> str:
    """Extract text from a string or a list of content parts, skipping parts without text."""
    if isinstance(value, list):
        return "".join(map(_content_to_text, value))
    if isinstance(value, dict):
        return _content_to_text(value.get("text"))
    if isinstance(value, str):
        # JSON allows unpaired surrogates, which cannot be encoded as UTF-8.
        return value if value.isascii() else value.encode(errors="replace").decode()
    return "" if value is None else json.dumps(value)
