"""Byte-pair encoding with a tokenization automaton.

The merge list is compiled into a deterministic automaton over tokens. It
starts with one state that has an arc for every byte. Each merge (left, right)
adds a gadget: the state after `left` is split, the copy loses its arc `right`,
and every state with an arc `left` gains an arc for the joined token. In the
end a token sequence is accepted exactly if byte-pair encoding produces it, so
encoding a word means finding the one accepted path that spells it.

All arcs of a token lead to one state, so a state is named by the token before
it, and the tables hold per merge only what its gadget changed: when a token
came in, from which parts, and when an arc was cut.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.batches import add_columns

# Entries that a task keeps of words already encoded and arcs already looked up.
CACHED = 200_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    moved = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(moved)) for b in range(256)]


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class MergeAutomaton:
    """The automaton of one merge list: `encode` spells a word as token ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.word_end = word_end
        self.letters = byte_letters()
        self.made: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        joined = {left + right for left, right in merges}
        if len(joined) != len(merges):
            raise ValueError("two merges make the same token")
        self.tokens = {t: i for t, i in vocabulary.items() if t not in joined}
        self.made.update(dict.fromkeys(self.tokens.values(), -1))
        for time, (left, right) in enumerate(merges):
            self._add_gadget(time, left, right, vocabulary[left + right])
        self.final = {t.removesuffix(word_end): i for t, i in self.tokens.items() if t.endswith(word_end)}
        self.longest_end = max(map(len, self.final), default=0)
        self.inner = {t: i for t, i in self.tokens.items() if not word_end or not t.endswith(word_end)}
        self.reach: dict[str, int] = {}  # length of the longest token that begins with three given letters
        for token in self.inner:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))

    def _add_gadget(self, time: int, left: str, right: str, joined: int) -> None:
        pair = self.tokens.get(left), self.tokens.get(right)
        if None in pair or not self._has_arc(*pair, time):
            return  # the two never meet, so the merge never applies
        self.cut[pair] = time
        self.made[joined] = time
        self.parts[joined] = pair
        self.tokens[left + right] = joined

    def _has_arc(self, before: int, token: int, time: int) -> bool:
        """Whether the state after `before` has an arc `token`, counting cuts up to `time`."""
        while True:
            if self.cut.get((before, token), time + 1) <= time:
                return False
            if self.made[before] > self.made[token]:
                time = min(time, self.made[before] - 1)  # its state began as that of its right part
                before = self.parts[before][1]
            elif self.made[token] >= 0:
                time = min(time, self.made[token])  # the arc came in beside that of its left part
                token = self.parts[token][0]
            else:
                return True

    def follows(self, before: int, token: int) -> bool:
        key = before, token
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) >= CACHED:
                self.arcs.clear()
            known = self.arcs[key] = self._has_arc(before, token, len(self.cut) + len(self.made))
        return known

    def encode(self, word: str) -> list[int]:
        """Token ids of a non-empty word.

        Takes the longest arc at each place and steps back where the states
        reached lead no further. Each place has one accepted path from the
        start of the word, so a place once left as a dead end stays one.
        """
        spelled = "".join(map(self.letters.__getitem__, word.encode()))
        size = len(spelled)
        inner, final, arcs, reach = self.inner.get, self.final.get, self.arcs.get, self.reach.get
        ids, begins, dead = [], [], set()
        at, end = 0, size
        while at < size:
            while end > at:
                if end < size:
                    token = inner(spelled[at:end])
                else:
                    token = final(spelled[at:]) if size - at <= self.longest_end else None
                if token is not None and end not in dead:
                    if not ids or arcs((ids[-1], token)) or self.follows(ids[-1], token):
                        break
                end = min(end - 1, at + reach(spelled[at : at + 3], 2)) if end == size else end - 1
            if end > at:
                ids.append(token)
                begins.append(at)
                at, end = end, size
            else:
                dead.add(at)
                ids.pop()
                at, end = begins.pop(), at - 1
        return ids


class _Known(dict):
    """Results of `compute` by argument, up to a number of entries."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= CACHED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class WordTokenizer:
    """A byte-pair tokenizer read from the JSON file format of the `tokenizers` library.

    It supports files that lower-case, split words by a pattern and mark word
    ends. Letters up to Latin Extended-B are normalized and split here; texts
    with others go through the library's own normalizer and splitter, so that
    both follow the same Unicode tables.
    """

    COMMON = re.compile("[\x00-\x1b\x20-\u024f\u2010-\u2027]*")

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.source = source
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.words = _Known(lambda word: pack(self.automaton.encode(word)))
        self.chunks = _Known(self._encode_chunk)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.labels = {i: t for t, i in (model["vocab"] | self.added).items()}
        self.library = None

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a text without white space."""
        normal = unicodedata.normalize("NFC", chunk).lower()
        return b"".join(map(self.words.__getitem__, self.pattern.findall(normal)))

    def _encode_plain(self, text: str) -> bytes:
        """Ids of a text without added tokens. No word reaches over white space."""
        if self.COMMON.fullmatch(text):
            return b"".join(map(self.chunks.__getitem__, text.split()))
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.source)
            self.byte_of = {c: b for b, c in enumerate(self.automaton.letters)}
        normal = self.library.normalizer.normalize_str(text)
        words = (w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(normal))
        return b"".join(self.words[bytes(map(self.byte_of.__getitem__, w)).decode()] for w in words)

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        parts = self.split_added.split(text) if self.split_added else [text]
        return b"".join(
            pack([self.added[part]])
            if part in self.added
            else self._encode_plain(part)
            for part in parts
        )


class TokenLabels:
    """The text of each token id in such a file, which is all that decoding needs."""

    def __init__(self, source: str):
        spec = json.loads(source)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in (spec["model"]["vocab"] | added).items()}

    def decode(self, packed: bytes | None) -> str:
        """The labels of the arcs taken, with a space between two."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


def _from_file(df: DataFrame, path: str, kind: type):
    """A function that gives each task a `kind` made from the file `path`, which only the driver needs to read."""
    source = df.sparkSession.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda: kind(source.value)


def encode(docs: DataFrame, path: str, text: str = "text", tokens: str = "tokens", keep: list[str] | None = None) -> DataFrame:
    """`docs` with a binary column `tokens`: ids as little-endian unsigned 32-bit integers.

    Whole texts are encoded; a null or empty text has no tokens. A column that
    is already named `tokens` is replaced. `keep` limits the columns carried
    over. `path` is a tokenizer file in the JSON format of `tokenizers`.
    """
    make = _from_file(docs, path, WordTokenizer)

    def start():
        tokenizer = make()
        return lambda texts: [pa.array([tokenizer.encode(x) for x in texts], pa.binary())]

    return add_columns(docs, text, T.StructType([T.StructField(tokens, T.BinaryType())]), start, keep)


def decode(docs: DataFrame, path: str, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """`docs` with a text column `text`, decoded from the ids in column `tokens` (null: empty text)."""
    make = _from_file(docs, path, TokenLabels)

    def start():
        labels = make()
        return lambda packed: [pa.array([labels.decode(x) for x in packed], pa.string())]

    return add_columns(docs, tokens, T.StructType([T.StructField(text, T.StringType())]), start)


def token_digests(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of both make runs comparable.

    Returns `doc_id`, `n_tokens`, `ids_sha256` (of the packed ids) and
    `decoded_sha256` (of the decoded text in UTF-8), one row per document.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    done = decode(encode(docs, path, keep=["doc_id"]), path)
    return done.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
