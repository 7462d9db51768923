"""Chat conversations as training text with a loss mask.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break.  Control strings inside a text gain a backslash
(``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``), so texts can neither open nor
close a turn and are restored exactly.

Formatting works on columns: the lengths of all headers, texts and endings of a
batch give their offsets by a running sum, and their bytes are copied into one
buffer allocated beforehand.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def _bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings) + 1]
    raw = strings.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], np.diff(offsets).astype(np.int64)


def _scatter(buffer: np.ndarray, segments: tuple[np.ndarray, np.ndarray], at: np.ndarray) -> None:
    """Copy segments laid end to end to their places in the buffer."""
    data, lengths = segments
    shift = at - (np.cumsum(lengths) - lengths)
    buffer[np.arange(len(data)) + np.repeat(shift, lengths)] = data


def formatted(turns: Column | str) -> Column:
    """Lists of (role, text) turns as one text each, with the byte spans to train on."""
    return F.arrow_udf(_format, "struct<formatted: string, loss_spans: array<struct<start: int, end: int>>>")(turns)


def _format(conversations: pa.Array) -> pa.Array:
    turns, bounds = conversations.flatten(), conversations.offsets.to_numpy()
    bounds = bounds - bounds[0]
    role = turns.field("role").fill_null("")
    text = pc.replace_substring_regex(turns.field("text").fill_null(""), r"<(\\*)\|", r"<\\\1|")
    safe_role = pc.replace_substring(pc.replace_substring(role, "\\", "\\\\"), "\n", "\\n")
    head = _bytes_of(pc.binary_join_element_wise(TURN_START, pc.replace_substring(safe_role, "<|", "<\\|"), "\n", ""))
    body = _bytes_of(text)
    tail = np.frombuffer(TURN_END.encode(), np.uint8)
    start = np.concatenate([[0], np.cumsum(head[1] + body[1] + len(tail))])
    buffer = np.empty(start[-1], np.uint8)
    body_at = start[:-1] + head[1]
    _scatter(buffer, head, start[:-1])
    _scatter(buffer, body, body_at)
    buffer[(body_at + body[1])[:, None] + np.arange(len(tail))] = tail
    whole = pa.Array.from_buffers(pa.string(), len(conversations), [
        None, pa.py_buffer(start[bounds].astype(np.int32)), pa.py_buffer(buffer)])
    trained = pc.equal(role, TRAINED_ROLE).to_numpy(zero_copy_only=False)
    origin = np.repeat(start[bounds[:-1]], np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [pa.array((body_at - origin)[trained].astype(np.int32)), pa.array((body_at + body[1] - origin)[trained].astype(np.int32))],
        names=["start", "end"])
    kept = np.concatenate([[0], np.cumsum(trained)])[bounds].astype(np.int32)
    return pa.StructArray.from_arrays([whole, pa.ListArray.from_arrays(pa.array(kept), spans)],
                                      names=["formatted", "loss_spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) from rows (conv_id, turn, role, text).

    Turns are ordered by ``turn`` (NULL first), ties by role and text; repeated
    rows stay repeated.  A NULL text or role reads as empty.  Loss spans are byte
    ranges of the assistant texts in ``formatted``.
    """
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    lists = turns.groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    return lists.select("conv_id", formatted("turns").alias("f")).select("conv_id", "f.*")


def unescape(text: str) -> str:
    """Restore a text's control strings."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for turn in text.split(TURN_START)[1:]:
        role, _, body = turn.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role.replace("<\\|", "<|"))
        turns.append((role, unescape(body[:-len(TURN_END)])))
    return turns


def masked_text(text: str, spans: list[dict]) -> str:
    """All text under the loss mask, as it was before formatting."""
    raw = text.encode()
    return "".join(unescape(raw[s["start"]:s["end"]].decode()) for s in spans)


def summary(conversation: Column | str, spans: Column | str) -> Column:
    """Turn count and digests, read back from formatted conversations."""
    from hashlib import sha256

    @F.arrow_udf("struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string>")
    def read_back(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for text, mask in zip(texts.to_pylist(), masks.to_pylist()):
            turns, loss = parse_turns(text), masked_text(text, mask)
            whole = "".join(f"{role}\n{body}\n" for role, body in turns)
            rows.append({"n_turns": len(turns), "turns_sha256": sha256(whole.encode()).hexdigest(),
                         "loss_chars": len(loss), "loss_sha256": sha256(loss.encode()).hexdigest()})
        return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                         ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))
    return read_back(conversation, spans)
