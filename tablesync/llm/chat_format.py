"""Format conversations as training texts, with the spans that count towards the loss.

A turn becomes ``<s>role[INST]text[/INST]</s>``. Control strings inside roles and texts get a
backslash after their first character, and those that have some already get one more, so the
turns can be read back exactly. Texts are assembled for a whole batch at once: the lengths of all
segments give their places in one buffer, into which markers and contents are copied.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.workers import ship_package

OPEN, MIDDLE, CLOSE = b"<s>", b"[INST]", b"[/INST]</s>"
TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)
ESCAPED = re.compile(r"([\[<])\\(\\*/?(?:INST\]|s>))")
#: Bytes of text put together at once; a longer conversation is put together alone.
CHUNK_BYTES = 4 << 20

FORMATTED = pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def escape(values: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(values.fill_null(""), r"([\[<])(\\*/?(?:INST\]|s>))", r"\1\\\2")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def contents(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string array and where each value starts; the end of the last one too."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2] or b"", np.uint8), offsets


def scatter(out: np.ndarray, places: np.ndarray, values: pa.Array) -> None:
    """Copy every value to its place in ``out``."""
    data, offsets = contents(values)
    lengths = np.diff(offsets)
    index = np.repeat(places - offsets[:-1], lengths) + np.arange(offsets[0], offsets[-1])
    out[index] = data[offsets[0] : offsets[-1]]


def assemble(roles: pa.Array, texts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Formatted conversations; ``bounds`` tells where each one's turns start, and the last one's end."""
    assistant = pc.equal(roles.fill_null(""), "assistant").to_numpy(zero_copy_only=False)
    roles, texts = escape(roles), escape(texts)
    role_bytes, text_bytes = (np.diff(contents(v)[1]) for v in (roles, texts))
    lengths = np.column_stack([
        np.full(len(roles), len(OPEN)), role_bytes, np.full(len(roles), len(MIDDLE)), text_bytes, np.full(len(roles), len(CLOSE))
    ])
    places = np.concatenate([[0], np.cumsum(lengths)])
    at = places[:-1].reshape(-1, 5)
    out = np.empty(places[-1], np.uint8)
    for column, marker in ((0, OPEN), (2, MIDDLE), (4, CLOSE)):
        out[at[:, column, None] + np.arange(len(marker))] = np.frombuffer(marker, np.uint8)
    scatter(out, at[:, 1], roles)
    scatter(out, at[:, 3], texts)
    starts = places[5 * bounds]
    formatted = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(out))
    # Spans count bytes from the start of their own conversation.
    own = np.repeat(starts[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [pa.array((at[:, 3] - own)[assistant]), pa.array((at[:, 4] - own)[assistant])], ["start", "end"]
    )
    taken = np.concatenate([[0], np.cumsum(assistant)])[bounds]
    return pa.StructArray.from_arrays(
        [formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(taken, pa.int32()), spans)], fields=list(FORMATTED)
    )


def format_turns(turns: pa.ListArray) -> pa.Array:
    """Formatted text and loss spans of conversations, each a list of ``role`` and ``text``."""
    bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(turns), 0).to_numpy())]).astype(np.int64)
    flat = turns.flatten()
    roles, texts = (pc.struct_field(flat, name) for name in ("role", "text"))
    size = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())])[bounds]
    done, parts = 0, []
    while done < len(turns):
        end = max(done + 1, int(np.searchsorted(size, size[done] + CHUNK_BYTES, "right")) - 1)
        first, last = bounds[done], bounds[end]
        parts.append(assemble(roles[first:last], texts[first:last], bounds[done : end + 1] - first))
        done = end
    return pa.concat_arrays(parts) if parts else pa.array([], FORMATTED)


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``messages`` has a row per turn (``conv_id``, ``turn``, ``role``, ``text``). Turns with equal numbers
    are ordered by role and text, NULL first; repeated rows are turns of their own. NULL roles and
    texts count as empty, and rows with a NULL ``conv_id`` form one conversation. ``loss_spans`` are the
    places of the assistant's texts, in bytes of the UTF-8 text, the end exclusive. A conversation is one value in
    the result, so one task puts it together.
    """
    ship_package(messages.sparkSession)

    @F.arrow_udf("struct<formatted: string, loss_spans: array<struct<start: long, end: long>>>")
    def formatted(turns: pa.Array) -> pa.Array:
        return format_turns(turns)

    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    grouped = messages.groupBy("conv_id").agg(turns.alias("turns"))
    return grouped.select("conv_id", formatted("turns").alias("out")).select("conv_id", "out.*")


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescape(role), unescape(content)) for role, content in TURN.findall(text)]


def read_loss_text(text: str, spans: list[dict]) -> str:
    """What the loss mask covers, without escapes."""
    data = text.encode()
    return "".join(unescape(data[span["start"] : span["end"]].decode()) for span in spans)


def digest_conversations(messages: DataFrame) -> DataFrame:
    """Format all conversations, read them back and digest what was read."""

    @F.arrow_udf("struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long>")
    def digested(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, marked in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            turns, loss = read_turns(text), read_loss_text(text, marked)
            spelled = "".join(f"{role}\n{content}\n" for role, content in turns)
            out.append({
                "n_turns": len(turns), "turns_sha256": hashlib.sha256(spelled.encode()).hexdigest(),
                "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(text),
            })
        return pa.array(out, pa.struct([
            ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
        ]))

    formatted = format_conversations(messages)
    return formatted.select("conv_id", digested("formatted", "loss_spans").alias("out")).select("conv_id", "out.*")
