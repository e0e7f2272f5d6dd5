"""Byte-pair encoding and decoding by dynamic programming over prefixes.

The merges of a byte-pair vocabulary give every prefix of a word one last
token. Going through a word from left to right, that token is the longest
vocabulary entry ending there which is compatible with the last token of the
prefix before it: no merge across the border of the two tokens may come
before the merges that build them. The entries ending at a position are
found with a suffix automaton (Aho-Corasick) over the vocabulary, and the
word's ids follow from the back-pointers. Compatibility of a pair and the
ids of a word are remembered by each worker, so a corpus costs little more
than splitting it into words.

Read are files of the tokenizers library that describe what CLIP-style
vocabularies use: NFC, white space and case folding, a split pattern, bytes
as printable characters and an end-of-word suffix.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cellcast.sources.shipping import ship_package

#: Pairs of tokens that a worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Documents whose ids and tokens a worker holds before it hands them on.
ROWS_AT_ONCE = 200
#: Characters of words with their ids and tokens that a worker remembers, in two halves of this size.
REMEMBERED_CHARACTERS = 40_000_000
#: What a remembered word takes besides its characters, in characters.
OVERHEAD = 300


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    names = {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}
    return [names[byte] for byte in range(256)]


class WordPieces(dict):
    """Maps a split piece of text to (ids, tokens, number), each joined by spaces.

    When the words remembered reach their limit, they become the older half, and
    the half before them is forgotten. Words that occur again move to the newer one.
    """

    def __init__(self, definition: str):
        self.older: dict[str, tuple[str, str, int]] = {}
        self.held = 0
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.characters = byte_characters()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.edges: dict[int, dict[str, list[tuple[str, int]]]] = {0: {}, -1: {}}
        # The end-of-word suffix becomes one character, so that a token's length is its number of symbols.
        self.end = "\n"
        self.entries = ahocorasick.Automaton()
        for token in self.ids:
            symbols = self.symbols(token)
            if self.merge(symbols) == [token]:  # entries that no merges lead to never occur
                self.entries.add_word(self.plain(token), (len(symbols), token))
        self.entries.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if split["type"] != "Split" or split["behavior"] != "Removed" or not split["invert"]:
            raise ValueError("the tokenizer does not split texts into words by a pattern")
        self.pattern = regex.compile(split["pattern"]["Regex"])

    def plain(self, token: str) -> str:
        """A token with its end-of-word suffix as one character."""
        return token[: -len(self.suffix)] + self.end if self.suffix and token.endswith(self.suffix) else token

    def symbols(self, token: str) -> list[str]:
        """The single symbols that merges start from."""
        plain = self.plain(token)
        if not plain.endswith(self.end):
            return list(plain)
        return [*plain[:-2], plain[-2:-1] + self.suffix]

    def merge(self, parts: list[str]) -> list[str]:
        """Apply the merges to a few symbols, always the earliest merge first."""
        while len(parts) > 1:
            ranked = [(self.ranks.get(pair, len(self.ranks)), at) for at, pair in enumerate(zip(parts, parts[1:]))]
            rank, at = min(ranked)
            if rank == len(self.ranks):
                break
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]
        return parts

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at one end (0 left, -1 right) of a token while it is built.

        Each entry is a piece and the rank of the merge that absorbs it.
        """
        known = self.edges[side].get(token)
        if known is None:
            known, parts = [], self.symbols(token)
            while len(parts) > 1:
                rank, at = min((self.ranks.get(pair, len(self.ranks)), at) for at, pair in enumerate(zip(parts, parts[1:])))
                if at == (0 if side == 0 else len(parts) - 2):
                    known.append((parts[side], rank))
                parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]
            known.append((token, len(self.ranks)))
            self.edges[side][token] = known
        return known

    def fit(self, left: str, right: str) -> bool:
        """Whether two tokens can stand next to each other in an encoding.

        They cannot when some merge across their border comes before both
        pieces at the border are absorbed into their own tokens. Of equal
        merges the one further left comes first.
        """
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) > REMEMBERED:
                self.compatible.clear()
            known = True
            for a, a_gone in self.edge(left, -1):
                for b, b_gone in self.edge(right, 0):
                    rank = self.ranks.get((a, b))
                    if rank is not None and rank < a_gone and rank <= b_gone:
                        known = False
            self.compatible[left, right] = known
        return known

    def encode_word(self, word: str) -> list[str]:
        """The tokens of one word."""
        text = "".join([self.characters[byte] for byte in word.encode("utf-8")])
        size = len(text)
        last: list[str | None] = [None] * (size + 1)
        length = [0] * (size + 1)
        compatible, fit = self.compatible, self.fit
        # The automaton reports the entries that end at a position longest first.
        for at, (count, token) in self.entries.iter(text + self.end if self.suffix else text):
            end = at + 1
            if self.suffix:
                if end == size:
                    continue  # the last symbol carries the suffix, which ends one character later
                end = min(end, size)
            if last[end] is not None:
                continue
            if end == count:
                last[end], length[end] = token, count
            elif (before := last[end - count]) is not None:
                good = compatible.get((before, token))
                if fit(before, token) if good is None else good:
                    last[end], length[end] = token, count
        tokens, end = [], size
        while end:
            tokens.append(last[end])
            end -= length[end]
        return tokens[::-1]

    def __missing__(self, word: str) -> tuple[str, str, int]:
        entry = self.older.get(word)
        if entry is None:
            tokens = self.encode_word(word)
            entry = (" ".join([str(self.ids[t]) for t in tokens]), " ".join(tokens), len(tokens))
        if self.held > REMEMBERED_CHARACTERS:
            self.older, self.held = dict(self), 0
            self.clear()
        self.held += OVERHEAD + len(word) + len(entry[0]) + len(entry[1])
        self[word] = entry
        return entry

    def encode(self, text: str) -> tuple[str, str, int]:
        """Ids and tokens of a whole text, each joined by spaces, and their number."""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        found: list[tuple[str, str, int]] = []
        for part in parts:
            if part in self.special:
                found.append((str(self.special[part]), part, 1))
            elif part:
                # Capital sigma folds to one small letter wherever it stands.
                folded = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found.extend(map(self.__getitem__, self.pattern.findall(folded)))
        if not found:
            return "", "", 0
        ids, tokens, counts = zip(*found)
        return " ".join(ids), " ".join(tokens), sum(counts)


@lru_cache(maxsize=2)
def word_pieces(definition: str) -> WordPieces:
    return WordPieces(definition)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``token_ids`` and ``decoded`` of every whole text.

    ``token_ids`` are the decimal ids joined by one space, without added begin
    or end tokens; special tokens written out in a text keep their own ids.
    ``decoded`` is the text that the ids stand for under a tokenizer without
    a decoder: its tokens joined by one space. A NULL text counts as empty
    and gives 0 and empty strings. Repeated rows get equal results; existing
    columns of the three names are replaced.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary, a few MB whatever the corpus

    added = T.StructType().add("n_tokens", "long").add("token_ids", "string").add("decoded", "string")
    docs = docs.drop(*added.names)
    at = docs.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(sent.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids, tokens, counts = zip(*(pieces.encode(text or "") for text in part.column(at).to_pylist()))
                columns = [*part.columns, pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(tokens, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, *added.names])

    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, *added.fields]))
