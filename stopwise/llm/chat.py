"""Chat conversations as token ids with a mask of what a model is trained to say.

A turn becomes ``TURN role BODY text END``.  The three marks have ids beyond
the vocabulary, and role and text are encoded on their own, so no text can
form a mark.  In the rendered string the marks are written out; a text that
holds such a string gets a backslash inside it, which reading removes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKS = ("</turn>", "<turn>", "<body>")
ESCAPE = re.compile(r"<(\\*(?:/turn|turn|body)>)")
UNESCAPE = re.compile(r"<\\(\\*(?:/turn|turn|body)>)")


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def escape(text: str) -> str:
    return ESCAPE.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"<\1", text)


def format_turns(turns: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(conv_id, turn, ids, loss, first_token)`` for each row of ``turns(conv_id, turn, role, text)``.

    ``ids`` are the turn's tokens and ``loss`` marks those to train on: the
    text of assistant turns.  ``first_token`` is the turn's place in its
    conversation.  Rows lie together by conversation in order of turn, role
    and text, nulls first.  Null roles and texts count as empty, repeated rows
    each as a turn, and rows without a ``conv_id`` as one conversation.
    """
    vocabulary = turns.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        end, turn, body = range(coder.n_vocab, coder.n_vocab + 3)
        held, place = None, 0
        for batch in batches:
            ids, masks, firsts = [], [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                parts = [[turn], coder.encode_ordinary(escape(role or "")), [body], coder.encode_ordinary(escape(text or "")), [end]]
                # Segment borders are the running sum of segment lengths.
                border = np.cumsum([len(x) for x in parts])
                mask = np.zeros(border[-1], dtype=bool)
                mask[border[2] : border[3]] = role == "assistant"
                if conv != held:
                    held, place = conv, 0
                ids.append([x for part in parts for x in part])
                masks.append(mask)
                firsts.append(place)
                place += int(border[-1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"),
                    batch.column("turn"),
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array(masks, pa.list_(pa.bool_())),
                    pa.array(firsts, pa.int64()),
                ],
                names=["conv_id", "turn", "ids", "loss", "first_token"],
            )

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("int"), "role", "text")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(encode, "conv_id bigint, turn int, ids array<int>, loss array<boolean>, first_token bigint")


def read_back(formatted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Digests of each conversation, decoded from the tokens and masks alone.

    ``formatted`` must come straight from ``format_turns``, whose order this
    relies on; a conversation is read turn by turn and never held as a whole.
    """
    vocabulary = formatted.sparkSession.sparkContext.broadcast(ranks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        end, turn, body = range(coder.n_vocab, coder.n_vocab + 3)
        done: list[tuple] = []
        state = None

        def close() -> None:
            if state:
                conv, n, turns_, loss_chars, loss, chars = state
                done.append((conv, n, turns_.hexdigest(), loss_chars, loss.hexdigest(), chars))

        for batch in batches:
            for conv, ids, mask in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "loss")), strict=True):
                if state is None or state[0] != conv:
                    close()
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                at = ids.index(body)
                assert ids[0] == turn and ids[-1] == end
                role, text = coder.decode(ids[1:at]), coder.decode(ids[at + 1 : -1])
                learned = unescape(coder.decode([x for x, m in zip(ids, mask, strict=True) if m]))
                state[1] += 1
                state[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += sum(map(len, MARKS)) + len(role) + len(text)
            if len(done) >= 1000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in done], schema=shape)
                done.clear()
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in done], schema=shape)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    shape = pa.schema(list(zip(names, kinds, strict=True)))
    return formatted.select("conv_id", "ids", "loss").mapInArrow(
        read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )


def ranks_in(tokenizer_dir: str | None, name: str) -> dict[bytes, int]:
    """A rank file of the folder, which by default the environment variable TOKENIZER_DIR names."""
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))
