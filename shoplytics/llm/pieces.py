"""SentencePiece encoding and decoding with one shared pass over sorted words.

Spaces become the mark U+2581 and a text splits into marked words, which no piece
crosses. The distinct words of a batch are sorted, which lays them out as the
depth-first walk of their trie: each word keeps the forward states of the prefix
that it shares with the word before and computes only the rest.

A forward state holds the last piece of the best path to the end of a prefix. In
a byte-pair model, a step from one piece to the next is either possible (merging
the text of both gives just these two) or not. Exactly one path has only possible
steps, and its pieces are those that merging the whole word gives.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from shoplytics.llm.common import chunks, free_names, read_table

MARK = "▁"
BYTE_PAIR = 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class PieceModel:
    """Pieces, scores and rules of a byte-pair SentencePiece model file."""

    def __init__(self, model: bytes) -> None:
        proto = model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep every character as it is are supported")
        if proto.trainer_spec.model_type != BYTE_PAIR:
            raise ValueError("only byte-pair models are supported")
        self.dummy_prefix = rules.add_dummy_prefix
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        if any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("user-defined pieces are not supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = [p.score for p in proto.pieces]
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.texts = [p.piece for p in proto.pieces]
        self.raw = [self._raw(p) for p in proto.pieces]
        self.possible: dict[int, bool] = {}
        alphabet = set().union(*self.ids)
        alone = "".join(c for c in "\n\t\r" if c not in alphabet)
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("the model has pieces that cross words")
        self.word = re.compile(rf"[{alone}]|{MARK}*[^{MARK}{alone}]+|{MARK}+" if alone else rf"{MARK}*[^{MARK}]+|{MARK}+")
        # Pieces by their characters from the last to the first; "" leads to the id of a whole piece.
        self.endings: dict = {}
        self.borders: dict[int, tuple[list, list]] = {}
        for piece, i in self.ids.items():
            if self._grow(piece, i):
                node = self.endings
                for c in reversed(piece):
                    node = node.setdefault(c, {})
                node[""] = i

    @staticmethod
    def _raw(piece) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        if piece.type == CONTROL:
            return b""
        return " ⁇ ".encode() if piece.type == UNKNOWN else piece.piece.replace(MARK, " ").encode()

    def _grow(self, piece: str, i: int) -> bool:
        """Merge a piece from its characters and note how its outer parts grow.

        The best joined part comes first, the leftmost of equals. The notes are
        (outer part, score of the merge that uses it up), for either end. False if
        merging ends in other pieces, so that this one never occurs.
        """
        parts, first, last = list(piece), [], []
        while len(parts) > 1:
            joined = [(self.scores[self.ids[p]], -k) for k, p in enumerate(map(str.__add__, parts, parts[1:])) if p in self.ids]
            if not joined:
                return False
            score, k = max(joined)
            k = -k
            if k == 0:
                first.append((parts[0], score))
            if k == len(parts) - 2:
                last.append((parts[-1], score))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        never = float("-inf")
        self.borders[i] = [*first, (piece, never)], [*last, (piece, never)]
        return True

    def _follows(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two pieces alone.

        Both sides grow by their own merges; the border falls if joining the two
        parts beside it is ever better than the next merge of either side.
        """
        before, after = self.borders[left][1], self.borders[right][0]
        i = j = 0
        apart = True
        while apart and (i < len(before) and j < len(after)):
            (a, left_next), (b, right_next) = before[i], after[j]
            joined = self.ids.get(a + b)
            if joined is not None and self.scores[joined] > left_next and self.scores[joined] >= right_next:
                apart = False
            elif left_next >= right_next and i < len(before) - 1:
                i += 1
            elif j < len(after) - 1:
                j += 1
            else:
                break
        self.possible[left << 20 | right] = apart
        return apart

    def _fallback(self, char: str) -> tuple[int, ...]:
        spelled = tuple(self.bytes.get(b, self.unknown) for b in char.encode("utf-8", "replace"))
        return spelled if self.bytes else (self.unknown,)

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        """Ids of every distinct word; the words come back in sorted order."""
        # For every prefix, its last piece (-1: a character without a piece) and where that begins.
        last, begin = [-1], [0]
        possible, endings = self.possible, self.endings
        previous = ""
        for word in sorted(words):
            shared, most = 0, min(len(previous), len(word))
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], begin[shared + 1 :]
            for end in range(shared, len(word)):
                node, at, options = endings, end, []
                while at >= 0 and (node := node.get(word[at])):
                    if "" in node:
                        options.append((node[""], at))
                    at -= 1
                # The longest piece that may follow the best path to its beginning.
                while options:
                    piece, at = options.pop()
                    before = last[at]
                    if before < 0 or ((step := before << 20 | piece) in possible and possible[step]) or (
                        step not in possible and self._follows(before, piece)
                    ):
                        break
                else:
                    piece, at = -1, end
                last.append(piece)
                begin.append(at)
            ids, end = [], len(word)
            while end:
                piece = last[end]
                if piece >= 0:
                    ids.append(piece)
                else:
                    ids.extend(reversed(self._fallback(word[end - 1])))
                end = begin[end]
            ids.reverse()
            previous = word
            yield word, tuple(ids)

    def split(self, text: str) -> list[str]:
        """Marked words of a text."""
        marked = text.replace(" ", MARK)
        return self.word.findall(MARK + marked if self.dummy_prefix and marked else marked)

    def decode(self, ids) -> str:
        """The text that ids stand for."""
        data = b"".join(map(self.raw.__getitem__, ids))
        if self.dummy_prefix and data.startswith(b" "):
            data = data[1:]
        return data.decode("utf-8", "replace")


@lru_cache(maxsize=1)
def load_model(model: bytes) -> PieceModel:
    """The model of a file's content, built once per Python process."""
    return PieceModel(model)


def encode_run(
    model: PieceModel, texts: list[str], known: dict[str, tuple[int, ...]]
) -> Iterator[tuple[np.ndarray, bool]]:
    """Ids of each text, and whether decoding them gives the text again; ``known`` holds the ids of earlier words."""
    split = [model.split(text) for text in texts]
    known.update(model.encode_words(list(set().union(*split) - known.keys())))
    for text, words in zip(texts, split):
        ids = list(itertools.chain.from_iterable(map(known.__getitem__, words)))
        yield np.array(ids, dtype=np.int32), model.decode(ids) == text


def encode_texts(docs: DataFrame, model_file: str, run_chars: int = 1_000_000, remembered: int = 150_000) -> DataFrame:
    """Add the piece ids of every whole text as ``pieces``, and as ``exact`` whether they decode to it.

    The driver reads the model file and hands it to the tasks. A NULL or empty
    text has no pieces. Words are encoded in runs of texts of ``run_chars``;
    up to ``remembered`` words are kept from one run to the next. Existing columns
    of these two names are replaced; all others stay.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("pieces array<int>, exact boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, known = load_model(shared.value), {}
        for texts in batches:
            for data in chunks(texts, run_chars):
                run = [d.decode("utf-8", "surrogatepass") for d in data]
                if len(known) > remembered:
                    known.clear()
                if len(model.possible) > 4 * remembered:
                    model.possible.clear()
                ids, exact = zip(*encode_run(model, run, known))
                # Results leave run by run, so that only one run's are held.
                yield pd.DataFrame({"pieces": pd.Series(ids, dtype=object), "exact": list(exact)})

    # One struct, taken apart afterwards, so that Spark runs the function once.
    (both,) = free_names(docs, "encoded")
    encoded = docs.withColumn(both, encode("text"))
    return encoded.withColumns({"pieces": F.col(f"{both}.pieces"), "exact": F.col(f"{both}.exact")}).drop(both)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add the text that ``pieces`` stand for as ``decoded``; NULL pieces give an empty text.

    A text comes back exactly unless it holds the mark U+2581 itself, which
    becomes a space.
    """
    with open(model_file, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model(shared.value)
        for pieces in batches:
            yield pieces.map(lambda ids: "" if ids is None else model.decode(ids)).astype(object)

    return encoded.withColumn("decoded", decoded("pieces"))


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its very text."""
    encoded = encode_texts(read_table(spark, location, "documents").select("doc_id", "text"), default_model())
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "exact")
