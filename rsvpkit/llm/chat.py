"""Conversations as token sequences with a loss mask over the assistant's words.

Roles and texts are encoded on their own and joined by reserved ids that no
text can produce, so a text that spells out a control string can't end its turn.
For readers of the decoded text, such strings are also escaped.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TURN_START, TEXT_START, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROLS = (TURN_START, TEXT_START, TURN_END)
LEARNED_ROLE = "assistant"
# A conversation is cut between turns once a part has this many ids.
PART_IDS = 1 << 20

PARTS = "conv_id long, part int, input_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """The text with a backslash more in each ``<|``, ``<\\|`` and so on, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class ChatTokens:
    """A byte-level tokenizer with reserved ids for the control strings, after its own ids."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self.start, self.text, self.end = range(size, size + len(CONTROLS))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast([escape(t) for t in texts], add_special_tokens=False)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids that hold no control id, still escaped."""
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


_loaded: dict[str, ChatTokens] = {}


def _tokens(path: str) -> ChatTokens:
    if path not in _loaded:
        _loaded[path] = ChatTokens(path)
    return _loaded[path]


def _assemble(turns: list[tuple[str, list[int], list[int]]], tokens: ChatTokens) -> tuple[np.ndarray, np.ndarray]:
    """The ids of whole turns, and the mask from a prefix sum over where learned texts begin and end."""
    ids, edges, at = [], [], 0
    for role, role_ids, text_ids in turns:
        ids += [tokens.start, *role_ids, tokens.text, *text_ids, tokens.end]
        if role == LEARNED_ROLE:
            edges.append((at + len(role_ids) + 2, len(ids) - 1))
        at = len(ids)
    change = np.zeros(len(ids) + 1, np.int8)
    for begin, end in edges:
        change[begin] += 1
        change[end] -= 1
    return np.array(ids, np.int32), np.cumsum(change[:-1]).astype(bool)


def _in_order(df: DataFrame, *order: str) -> DataFrame:
    """Rows of each conversation together; ``conv_id`` becomes a text, since pandas would round long ids beside nulls."""
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order).withColumn("conv_id", F.col("conv_id").cast("string"))


def format_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Each conversation's ``input_ids`` and ``loss_mask``, turns in the order of ``turn``.

    A long conversation comes in several rows, numbered by ``part`` and cut
    between turns, so a task holds one part at a time.  Null roles and texts
    count as empty.  Turns with the same number follow by role and text; rows
    with a null ``conv_id`` form a conversation of their own.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, at, part, held, size = _tokens(tokenizer), None, 0, [], 0

        def flush() -> pd.DataFrame:
            ids, mask = _assemble(held, tokens)
            frame = pd.DataFrame({"conv_id": pd.array([at], "Int64"), "part": [part]})
            return frame.assign(input_ids=[ids], loss_mask=[mask])

        for batch in batches:
            roles, texts = batch["role"].tolist(), batch["text"].tolist()
            encoded = zip(batch["conv_id"], roles, tokens.encode(roles), tokens.encode(texts), strict=True)
            for conv_id, role, role_ids, text_ids in encoded:
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if held and (conv_id != at or size >= PART_IDS):
                    yield flush()
                    part, held, size = part + 1 if conv_id == at else 0, [], 0
                at = conv_id
                held.append((role, role_ids, text_ids))
                size += len(role_ids) + len(text_ids)
        if held:
            yield flush()

    turns = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return _in_order(turns, "turn", "role", "text").mapInPandas(build, PARTS)


def _turns_of(ids: np.ndarray, mask: np.ndarray, tokens: ChatTokens) -> Iterator[tuple[str, str, str]]:
    """Role, text and text under the loss mask of each turn in a part."""
    for start, middle, end in zip(*(np.flatnonzero(ids == c) for c in (tokens.start, tokens.text, tokens.end)), strict=True):
        text, learned = ids[middle + 1 : end], ids[start:end][mask[start:end]]
        yield tokens.decode(ids[start + 1 : middle]), tokens.decode(text), tokens.decode(learned)


def summarize(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What the token sequences of each conversation say, read back from their ids and masks.

    ``turns_sha256`` is the digest of role, line feed, text and line feed for each
    turn; ``loss_sha256`` and ``loss_chars`` cover the text under the loss mask; and
    ``formatted_chars`` is the length of the decoded sequence with its control strings.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _tokens(tokenizer)
        parts = (row for batch in batches for row in zip(*(batch[c] for c in ("conv_id", "input_ids", "loss_mask")), strict=True))
        for conv_id, own in groupby(parts, key=lambda row: None if pd.isna(row[0]) else int(row[0])):
            turns, learned, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, ids, mask in own:
                for role, text, loss in _turns_of(np.asarray(ids), np.asarray(mask, bool), tokens):
                    turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                    learned.update(unescape(loss).encode())
                    n_turns, loss_chars = n_turns + 1, loss_chars + len(unescape(loss))
                    chars += len(role) + len(text) + sum(map(len, CONTROLS))
            row = {"n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars}
            row |= {"loss_sha256": learned.hexdigest(), "formatted_chars": chars}
            yield pd.DataFrame({"conv_id": pd.array([conv_id], "Int64"), **{k: [v] for k, v in row.items()}})

    return _in_order(formatted, "part").mapInPandas(read, schema)
