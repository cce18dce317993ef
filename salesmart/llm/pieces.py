"""Encoding with a SentencePiece vocabulary by streaming Viterbi, and decoding."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"  # stands for a blank in pieces
LOWEST = float("-inf")
NONE, SPELLED = -1, -2
_STRETCH = re.compile(r"\n| *[^ \n]+| +")
# Word encodings that a Python worker remembers at most: frequent words come up early, others are searched again.
REMEMBERED = 150_000
TEXTS_AT_ONCE = 500


@dataclass
class Pieces:
    """A vocabulary: its pieces as a tree of letters, and the ids that stand for single bytes."""

    tree: dict
    bytes_: dict[int, int]
    unknown: int
    longest: int
    penalty: float  # score of a character without a piece
    parted: bool = False  # whether no piece goes on after a line end or from a letter into a blank
    texts: list[bytes] = field(default_factory=list)
    known: dict[str, bytes] = field(default_factory=dict)

    def __getstate__(self):
        return {**self.__dict__, "known": {}}


def load_pieces(path: str) -> Pieces:
    """Read a vocabulary file of the ``sentencepiece`` library (on Spark's driver only)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces, single, texts = {}, {}, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            single[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(b"")
        else:
            pieces[piece] = (i, model.get_score(i))
            texts.append(piece.replace(BLANK, " ").encode())
    lowest = min(score for _, score in pieces.values())
    parted = not any("\n" in piece or re.search(f"[^{BLANK}]{BLANK}", piece) for piece in pieces)
    return Pieces(letter_tree(pieces, lowest - 10), single, model.unk_id(), max(map(len, pieces)), lowest - 10, parted, texts)


def letter_tree(pieces: dict[str, tuple[int, float]], penalty: float) -> dict:
    """The pieces by letter: ``{letter: [id, score, length, what may follow]}``.

    Where no piece ends, the id is ``NONE``; a first letter that is no piece itself has the penalty and ``SPELLED``.
    """
    tree: dict = {}
    for text, (i, score) in pieces.items():
        follow = tree
        for length, letter in enumerate(text, 1):
            node = follow.setdefault(letter, [NONE, 0.0, length, {}] if length > 1 else [SPELLED, penalty, 1, {}])
            follow = node[3]
        node[:2] = i, score
    return tree


def segment(text: str, vocabulary: Pieces) -> list[int]:
    """The ids of the best segmentation, by the sum of scores, which are settled as soon as they are certain.

    Only a window of positions is kept. Pieces have a longest length, so
    whatever comes later continues from one of the last positions. Once the
    best ways to all of these pass through one boundary, the ids before it are final.
    Of equal sums, the longer last piece wins. A character without a piece is spelled in bytes.
    """
    tree, longest = vocabulary.tree, vocabulary.longest
    unknown = [SPELLED, vocabulary.penalty, 1, {}]
    size, done, ids = len(text), 0, []
    # by position from ``done``: the best sum, and the last piece on the way to it
    room = min(size, 5 * longest) + 1
    score, last = [0.0] + [LOWEST] * (room - 1), [unknown] * room

    for at in range(size):
        place, follow = at - done, tree
        here = score[place]
        for letter in text[at:at + longest]:
            node = follow.get(letter)
            if node is None:
                if follow is not tree:
                    break
                node = unknown
            place += 1
            i, own, _, follow = node
            if i != NONE and here + own > score[place]:
                score[place], last[place] = here + own, node
        if at + 1 - done >= 4 * longest:
            live = {place for place in range(at + 1 - done, room) if score[place] > LOWEST}
            while len(live) > 1:  # step back from the farthest until all ways meet
                end = max(live)
                live = live - {end} | {end - last[end][2]}
            meet = live.pop()
            if meet:
                ids += _way(text, done, meet, last, vocabulary)
                score, last, done = score[meet:], last[meet:], done + meet
            more = min(size - done, max(5 * longest, at + 1 + longest - done)) + 1 - len(score)
            score, last = score + [LOWEST] * more, last + [unknown] * more
            room = len(score)
    return ids + _way(text, done, size - done, last, vocabulary)


def _way(text: str, done: int, end: int, last: list, vocabulary: Pieces) -> list[int]:
    """The ids on the best way to a position."""
    ids = []
    while end:
        i, _, length, _ = last[end]
        if i == SPELLED:
            ids += reversed(_spelled(text[done + end - 1], vocabulary))
        else:
            ids.append(i)
        end -= length
    ids.reverse()
    return ids


def _spelled(text: str, vocabulary: Pieces) -> list[int]:
    return [vocabulary.bytes_.get(byte, vocabulary.unknown) for byte in text.encode("utf-8", "replace")]


def encode_text(text: str, vocabulary: Pieces) -> np.ndarray:
    """Piece ids of a text, which gets a leading blank as the vocabulary expects.

    Where no piece goes on after a line end or from a letter into a blank, all
    ways meet there, so such stretches are encoded once and remembered. A
    character that looks like the mark for blanks is spelled in bytes.
    """
    known = vocabulary.known
    out = []
    for word in _STRETCH.findall(" " + text) if vocabulary.parted else (" " + text,):
        ids = known.get(word)
        if ids is None:
            ids = []
            for part in re.split(f"({BLANK})", word) if BLANK in word else (word,):
                ids += (_spelled(part, vocabulary) if part == BLANK
                        else segment(part.replace(" ", BLANK), vocabulary))
            ids = array("i", ids).tobytes()
            if len(word) <= 64 and len(known) < REMEMBERED:
                known[word] = ids
        out.append(ids)
    return np.frombuffer(b"".join(out), np.int32)


def decode_ids(ids: np.ndarray, vocabulary: Pieces) -> str:
    """The text of piece ids, without the leading blank."""
    texts = vocabulary.texts
    return b"".join(map(texts.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def decoder(vocabulary: Pieces):
    """A function of a column of piece ids that gives the text; null stays null."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([None if row is None else decode_ids(np.asarray(row), vocabulary) for row in ids], dtype=object)

    return decode


def encode_texts(docs: DataFrame, vocabulary: Pieces) -> DataFrame:
    """``doc_id, piece_ids, restored`` of every row of ``docs(doc_id, text)``.

    ``restored`` tells whether decoding gives the text back. A null text has null ids; an
    empty one has those of the leading blank. A task holds the ids of few texts at a time.
    The vocabulary is broadcast, so a Python worker keeps one copy, with the words it remembers, for all of its tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                texts = part.column(1).to_pylist()
                ids = [np.empty(0, np.int32) if text is None else encode_text(text, vocabulary) for text in texts]
                same = [text is None or decode_ids(row, vocabulary) == text for text, row in zip(texts, ids)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                missing = np.array([*(text is None for text in texts), False])
                lists = pa.ListArray.from_arrays(pa.array(ends, mask=missing), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(same)],
                                                 ["doc_id", "piece_ids", "restored"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece_ids array<int>, restored boolean")
