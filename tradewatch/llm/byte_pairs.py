"""Encoding texts as tokens of a byte-level byte-pair vocabulary, and decoding them.

A text is cut into words, and each word starts as its single bytes. The adjacent
pair that comes first in the vocabulary's list of merges becomes one part, again
and again, until no listed pair is left. A short word keeps its parts and the
ranks of their adjacent pairs in two plain lists: each step scans the ranks for the
least one, deletes the boundary there and looks up the two ranks beside it. Long
words, for which such scans would take time by the square of the length, take the
pairs from a heap instead. Words repeat, so each task remembers their tokens.

Tokens are stored as little-endian unsigned 32-bit integers in one binary value,
as training loaders map them into memory.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tradewatch.llm.common import whole_text

#: Words of more bytes take pairs from a heap.
SHORT_WORD = 128
#: Words whose tokens a task remembers; at that number it starts afresh.
REMEMBERED_WORDS = 1 << 19
#: No pair of this rank or a higher one is listed.
NO_RANK = 1 << 40
#: Values that a task converts and hands back at once; Spark sends it thousands in one batch.
ROWS_AT_ONCE = 128


def _word_pattern(letters: str, digits: str, spaces: str) -> str:
    """English endings, letters, digits, other symbols (each with a blank before it), and white space."""
    symbols = f"[^{letters}{digits}{spaces}]"
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?{symbols}+|[{spaces}]+(?![^{spaces}])|[{spaces}]+"


WORDS = regex.compile(_word_pattern(r"\p{L}", r"\p{N}", r"\p{White_Space}"))
#: The same for texts of characters below U+0100, where it takes less than half the time.
LATIN_WORDS = re.compile(_word_pattern("A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"))


@cache
def _recent_letters() -> re.Pattern:
    """Letters and digits that Python's own tables don't know yet. Libraries disagree about them."""
    unknown = (chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Cn")
    return re.compile(f"[{''.join(filter(regex.compile(r'[\p{L}\p{N}]').match, unknown))}]")


def split_text(text: str) -> list[str]:
    """The words of a text, which together are the whole text."""
    try:
        text.encode("latin-1")
        return LATIN_WORDS.findall(text)
    except UnicodeEncodeError:
        if not _recent_letters().search(text):
            return WORDS.findall(text)
    words = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in words]


def byte_letters() -> dict[str, int]:
    """The letters by which vocabularies write bytes: printable ones as they are, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A vocabulary, read from the text of its ``tokenizer.json``."""

    def __init__(self, definition: str):
        told = json.loads(definition)
        splitter, model = told["pre_tokenizer"], told["model"]
        plain = splitter and splitter["type"] == "ByteLevel" and not splitter["add_prefix_space"] and splitter.get("use_regex", True)
        if model["type"] != "BPE" or model.get("ignore_merges") or not plain or told["normalizer"]:
            raise ValueError("only byte-level byte-pair vocabularies without a normalizer are supported")
        ids, letters = model["vocab"], byte_letters()
        self.of_byte = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.bytes_of = {i: bytes(map(letters.__getitem__, token)) for token, i in ids.items()}
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left], ids[right]] = len(self.merged)
            self.merged.append(ids[left + right])
        self.special = {x["content"]: x["id"] for x in told["added_tokens"]}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_text = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.special else None

    def merge(self, word: bytes) -> list[int]:
        """The tokens of one word."""
        parts = [self.of_byte[b] for b in word]
        return self._merge_short(parts) if len(parts) <= SHORT_WORD else self._merge_long(parts)

    def _merge_short(self, parts: list[int]) -> list[int]:
        rank_of, merged = self.ranks.get, self.merged
        ranks = list(map(rank_of, zip(parts, parts[1:]), repeat(NO_RANK)))
        while ranks and (least := min(ranks)) != NO_RANK:
            at = ranks.index(least)
            new = parts[at] = merged[least]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], new), NO_RANK)
            if at < len(ranks):
                ranks[at] = rank_of((new, parts[at + 1]), NO_RANK)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order; parts keep their places and know their neighbours."""
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        waiting = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.ranks.get(pair)) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, at = heapq.heappop(waiting)
            gone = after[at]
            if parts[at] < 0 or gone == end or self.ranks.get((parts[at], parts[gone])) != rank:
                continue  # one of the two has been merged since
            parts[at], parts[gone] = self.merged[rank], -1
            after[at] = after[gone]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end:
                    rank = self.ranks.get((parts[left], parts[after[left]]))
                    if rank is not None:
                        heapq.heappush(waiting, (rank, left))
        return [p for p in parts if p >= 0]

    def encoder(self) -> Callable[[str], bytes]:
        """Encodes whole texts; special tokens written out in a text become those tokens."""
        known = _Known(self)

        def encode(text: str) -> bytes:
            if not any(token in text for token in self.special):
                return b"".join(map(known.__getitem__, split_text(text)))
            pieces = self.special_text.split(text)
            return b"".join(struct.pack("<I", self.special[x]) if i % 2 else b"".join(map(known.__getitem__, split_text(x))) for i, x in enumerate(pieces))

        return encode

    def decode(self, tokens: bytes) -> str:
        """The text of the tokens; unknown ones are left out, and bytes that are no UTF-8 become U+FFFD."""
        ids = np.frombuffer(tokens, "<u4").tolist()
        return b"".join([self.bytes_of.get(i, b"") for i in ids]).decode("utf-8", "replace")


class _Known(dict):
    """Packed tokens by word, found when first asked for."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self.pairs.merge(word.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(ids) <= SHORT_WORD:
            self[word] = packed
        return packed


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _converted(batches: Iterator[pa.Array], convert: Callable, kind: pa.DataType) -> Iterator[pa.Array]:
    """The converted values of all batches, in smaller ones, so that a task never holds the results of a whole batch."""
    for values in batches:
        for at in range(0, len(values), ROWS_AT_ONCE):
            yield pa.array([convert(x.as_py()) for x in values.slice(at, ROWS_AT_ONCE)], kind)


def encode(text: Column, definition: str) -> Column:
    """The packed tokens of a text column; NULL and empty texts have none."""

    @F.arrow_udf("binary")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _converted(batches, BytePairs(definition).encoder(), pa.binary())

    return tokens(F.make_valid_utf8(whole_text(text)))


def decode(tokens: Column, definition: str) -> Column:
    """The text of a column of packed tokens; NULL gives an empty text."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _converted(batches, BytePairs(definition).decode, pa.string())

    return texts(F.coalesce(tokens, F.lit(b"")))


def token_count(tokens: Column) -> Column:
    return F.call_function("div", F.octet_length(tokens).cast("long"), F.lit(4))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again: number of tokens, and digests of the tokens and of the decoded text.

    ``vocabulary`` is the path of a ``tokenizer.json``; by default ``byte_bpe_50k.json``
    in the folder that the environment variable TOKENIZER_DIR names. Repeated rows
    give a row each; a NULL text counts as empty.
    """
    definition = read_definition(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    encoded = docs.select("doc_id", encode(F.col("text"), definition).alias("tokens"))
    return encoded.select(
        "doc_id",
        token_count(F.col("tokens")).alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("tokens"), definition), 256).alias("decoded_sha256"),
    )
