"""Encoding texts into the pieces of a SentencePiece BPE model, and back.

Spaces become marks, and a text is cut into marked words at places that no piece spans.
Distinct words are sorted, which walks their trie depth first, and each is scanned forward
as in Viterbi decoding: for every prefix one best segmentation survives, of which only the
last piece is kept. A word starts from the states of the prefix it shares with the word
before it.

In a BPE model the best segmentation is the one that the merges produce. Two pieces may
follow each other in it exactly if merging their joined text gives these two pieces again,
so a piece extends a prefix when it may follow the prefix's last piece. The ids are those
that the SentencePiece library gives.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from variantlab.llm.columns import end_to_end
from variantlab.session import ship_package

MARK = "▁"
#: Characters of text whose words are sorted together.
CHUNK = 500_000
#: Texts that are decoded together.
DECODED = 500
#: Words whose ids are kept, and entries of each other cache. Rare words fill the first, so a larger one gains little.
WORDS, CACHE = 120_000, 400_000
NEVER = float("-inf")


class Memory(dict):
    """Results of a function by its argument, forgotten when there are CACHE of them."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        if len(self) >= CACHE:
            self.clear()
        self[key] = result = self.function(key)
        return result


class PieceModel:
    """The pieces of a model file's content, with encoding and decoding of single texts."""

    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)} | set(self.bytes.values())
        self.ids = {model.id_to_piece(i): i for i in ids if i not in special}
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.unknown = model.unk_id()
        self.opening = MARK if model.encode("a", out_type=str)[0][0] == MARK else ""  # put before every text
        text = [b"" if i in special else model.id_to_piece(i).replace(MARK, " ").encode() for i in ids]
        for value, i in self.bytes.items():
            text[i] = bytes([value])
        self.text = pa.array(text, pa.large_binary())
        if any(MARK in piece.lstrip(MARK) or "\n" in piece for piece in self.ids):
            raise ValueError("the model has pieces that span words")
        self.words = re.compile(f"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n+")
        self.apart, self.matches, self.numbers = Memory(self.stay_apart), Memory(self.match), Memory(self.ids_of)
        self.known: dict[str, tuple[int, ...]] = {}

    @cached_property
    def beginnings(self) -> set[str]:
        return {piece[:k] for piece in self.ids for k in range(len(piece) + 1)} | {""}

    def merge(self, text: str) -> list[str]:
        """Merge characters pair by pair, the best-scored and then the leftmost pair first."""
        parts, score = list(text), self.score.get
        gains = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > NEVER:
            k = gains.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del gains[k]
            for pair in range(max(0, k - 1), min(k + 1, len(gains))):
                gains[pair] = score(parts[pair] + parts[pair + 1], NEVER)
        return parts

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether the second piece may follow the first, or start a word where that is ""."""
        return self.merge("".join(pair)) == [piece for piece in pair if piece]

    def match(self, text: str) -> tuple[str, list[tuple[int, str]]]:
        """The longest end of ``text`` that begins a piece, and the pieces that end ``text``, longest first.

        Put before the next character, that end is all that later matches need to know.
        """
        last = text[-1]
        while text not in self.beginnings:
            text = text[1:]
        ends = [(len(text) - k, text[k:]) for k in range(len(text)) if text[k:] in self.ids]
        return text, ends if last in self.ids else [*ends, (1, last)]

    def learn(self, words: Iterable[str]) -> None:
        """Encode new words in sorted order, sharing the states of common prefixes."""
        matches, apart = self.matches, self.apart
        begun, last, previous = [""], [""], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del begun[shared + 1 :], last[shared + 1 :]
            for char in word[shared:]:
                text, pieces = matches[begun[-1] + char]
                begun.append(text)
                for size, piece in pieces:
                    if apart[last[-size], piece]:
                        last.append(piece)
                        break
            found, end = [], len(word)
            while end:
                found.append(last[end])
                end -= len(last[end])
            self.known[word] = tuple(chain.from_iterable(map(self.numbers.__getitem__, reversed(found))))
            previous = word

    def ids_of(self, piece: str) -> list[int]:
        """A piece's id, or those of its bytes where the model lacks the character."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes.get(b, self.unknown) for b in piece.encode("utf-8", "replace")]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        cut = [self.words.findall(self.opening + text.replace(" ", MARK)) if text else [] for text in texts]
        if len(self.known) > WORDS:
            self.known.clear()
        self.learn(set(chain.from_iterable(cut)).difference(self.known))
        return (np.fromiter(chain.from_iterable(map(self.known.__getitem__, words)), np.int32) for words in cut)

    def decode(self, ids: pa.ListArray) -> Iterator[str | None]:
        """The texts of lists of ids; null gives null."""
        taken = self.text.take(ids.flatten())
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(taken))))[np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))]
        joined, start = end_to_end(taken), 0
        for end, valid in zip(ends.tolist(), ids.is_valid().to_pylist()):
            yield joined[start + len(self.opening) : end].decode("utf-8", "replace") if valid else None
            start = end


_LOADED: dict[int, PieceModel] = {}


def _model(content: bytes) -> PieceModel:
    """The model of this worker process, loaded once."""
    key = hash(content)
    if key not in _LOADED:
        _LOADED[key] = PieceModel(content)
    return _LOADED[key]


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of about CHUNK characters, with their start."""
    start, size, run = 0, 0, []
    for k, value in enumerate(texts):
        run.append(value.as_py())
        size += len(run[-1] or "")
        if size >= CHUNK:
            yield start, run
            start, size, run = k + 1, 0, []
    if run:
        yield start, run


def _with_column(df: DataFrame, name: str, kind: T.DataType, run) -> DataFrame:
    ship_package(df.sparkSession)
    kept = df.select(*[c for c in df.columns if c.lower() != name])
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(name, kind)]))


def encode(docs: DataFrame, content: bytes) -> DataFrame:
    """``docs`` with piece_ids added (replaced, if there is such a column).

    ``content`` is that of a SentencePiece BPE model file. A null text gives null, an empty
    one no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)  # one vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for batch in batches:
            for start, texts in _chunks(batch.column("text")):
                ids = model.encode([text or "" for text in texts])
                column = pa.array([None if text is None else found for text, found in zip(texts, ids)], pa.list_(pa.int32()))
                yield batch.slice(start, len(texts)).append_column("piece_ids", column)

    return _with_column(docs, "piece_ids", T.ArrayType(T.IntegerType()), run)


def decode(encoded: DataFrame, content: bytes) -> DataFrame:
    """``encoded`` with decoded_text added, from its piece_ids; null ids give null.

    The text comes back as it was, except that a literal mark character becomes a space.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(content)  # one vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for batch in batches:
            for start in range(0, len(batch), DECODED):
                part = batch.slice(start, DECODED)
                yield part.append_column("decoded_text", pa.array(model.decode(part.column("piece_ids")), pa.string()))

    return _with_column(encoded, "decoded_text", T.StringType(), run)
