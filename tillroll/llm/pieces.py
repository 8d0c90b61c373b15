"""SentencePiece encoding and decoding with a shared-prefix forward pass.

A text is a sequence of marked words: each word with the spaces before it,
written as U+2581. Pieces never cross from a word into the next word's mark,
so every distinct word of a batch is encoded once. The words are sorted, which
lines them up as a depth-first walk of their trie: a word takes over the
forward states of the prefix it shares with the one before it and computes
only the rest.

The model merges pairs of pieces by score, so the forward state of a prefix is
the last piece of its encoding. A piece may follow another if merging the two
pieces' characters gives just these two; exactly one piece ending at a place
meets this, and the path back from the end is the model's own encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import in_short_batches, read_table

MARK = "▁"
#: Words with their marks; a line feed has no piece and stands alone.
MARKED_WORDS = re.compile(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")


@dataclass(frozen=True)
class PieceModel:
    """Pieces by id, their scores, and the id of byte 0; the ids of all bytes follow it."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    first_byte: int

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece model of the pair-merging kind with byte pieces."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = [model.is_control(i) or model.is_unknown(i) for i in ids]
        pieces = tuple("" if special[i] else model.id_to_piece(i) for i in ids)
        return cls(pieces, tuple(model.get_score(i) for i in ids), model.piece_to_id("<0x00>"))


class Encoder:
    """Encodes marked words. Characters without a piece are kept as ``-1 - code point`` until the end."""

    def __init__(self, model: PieceModel):
        self.model = model
        byte_ids = range(model.first_byte, model.first_byte + 256)
        self.ids = {piece: i for i, piece in enumerate(model.pieces) if piece and i not in byte_ids}
        self.fits: dict[int, bool] = {}
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 1:
                lengths.setdefault(piece[-2:], set()).add(len(piece))
        #: Lengths of the pieces that end in two given characters, longest first.
        self.lengths = {end: tuple(sorted(own, reverse=True)) for end, own in lengths.items()}

    def _merged(self, text: str) -> list[str]:
        """Merge neighbouring pieces, best score and then leftmost first, until none is left to merge."""
        parts, ids, scores = list(text), self.ids, self.model.scores
        while len(parts) > 1:
            best, at = -np.inf, -1
            for i in range(len(parts) - 1):
                found = ids.get(parts[i] + parts[i + 1])
                if found is not None and scores[found] > best:
                    best, at = scores[found], i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, before: int, piece: int) -> bool:
        pieces = self.model.pieces
        left = pieces[before] if before >= 0 else ""
        return self._merged(left + pieces[piece]) == ([left, pieces[piece]] if left else [pieces[piece]])

    def encode(self, words: list[str]) -> list[list[int]]:
        """Piece ids of sorted distinct words."""
        fits, out = self.fits, []
        id_of, fits_of, lengths_of = self.ids.get, fits.get, self.lengths.get
        last, size, previous = [-1], [0], ""
        for word in words:
            shared, most = 0, min(len(word), len(previous))
            while shared < most and word[shared] == previous[shared]:
                shared += 1
            del last[shared + 1 :], size[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths_of(word[end - 2 : end], ()) if end > 1 else ():
                    if length <= end:
                        piece = id_of(word[end - length : end])
                        if piece is not None:
                            pair = last[end - length] << 20 | piece
                            good = fits_of(pair)
                            if good is None:
                                good = fits[pair] = self._fits(last[end - length], piece)
                            if good:
                                last.append(piece)
                                size.append(length)
                                break
                else:
                    last.append(id_of(word[end - 1], ~ord(word[end - 1])))
                    size.append(1)
            at, path = len(word), []
            while at:
                path.append(last[at])
                at -= size[at]
            if min(path) < 0:
                first = self.model.first_byte
                path = [i for p in path for i in ([p] if p >= 0 else [first + b for b in reversed(chr(~p).encode("utf-8", "replace"))])]
            path.reverse()
            out.append(path)
            previous = word
        return out


def encode_texts(encoder: Encoder, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece ids of all texts, one after another, where each text's begin, and whether each text decodes.

    A text decodes if all its words do, as decoding joins what the pieces stand for.
    """
    known: dict[str, int] = {}
    which: list[np.ndarray] = []
    for text in texts:
        words = MARKED_WORDS.findall((" " + text).replace(" ", MARK)) if text else []
        which.append(np.fromiter((known.setdefault(word, len(known)) for word in words), dtype=np.int32, count=len(words)))
    order = sorted(known)
    paths = encoder.encode(order)
    sizes = np.zeros(len(known) + 1, dtype=np.int64)
    place = np.fromiter((known[word] for word in order), dtype=np.int64, count=len(order))
    sizes[place] = [len(path) for path in paths]
    fails = np.zeros(len(known), dtype=bool)
    fails[place] = [spell(encoder.model, path) != word for path, word in zip(paths, order)]
    flat = np.fromiter((i for path in paths for i in path), dtype=np.int32)
    begin = np.zeros(len(known), dtype=np.int64)
    begin[place] = np.concatenate([[0], np.cumsum(sizes[place])])[:-1] if len(place) else 0
    used = np.concatenate(which) if which else np.zeros(0, np.int32)
    length = sizes[used]
    ends = np.cumsum(length)
    spread = np.arange(ends[-1] if len(ends) else 0, dtype=np.int32) - np.repeat((ends - length - begin[used]).astype(np.int32), length)
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in which])]).astype(np.int64)
    failed = np.concatenate([[0], np.cumsum(fails[used])])[bounds]
    return flat[spread], np.concatenate([[0], ends])[bounds], np.diff(failed) == 0


def spell(model: PieceModel, ids: list[int]) -> str:
    """What a sequence of piece ids stands for, with marks for spaces. Control pieces give nothing."""
    pieces, first = model.pieces, model.first_byte
    if not any(first <= i < first + 256 for i in ids):
        return "".join([pieces[i] for i in ids])
    parts = [bytes([i - first]) if first <= i < first + 256 else pieces[i].encode() for i in ids]
    return b"".join(parts).decode("utf-8", "replace")


def decode(model: PieceModel, ids: list[int]) -> str:
    """The text that a sequence of piece ids encodes."""
    return spell(model, ids).replace(MARK, " ").removeprefix(" ")


#: Texts are encoded together until they have this many characters.
TURN_CHARS = 1 << 22


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str | None]]]:
    """Ids and texts of as many rows as make a turn."""
    ids: list[int | None] = []
    texts: list[str | None] = []
    chars = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids.append(doc_id)
            texts.append(text)
            chars += len(text or "")
            if chars >= TURN_CHARS:
                yield ids, texts
                ids, texts, chars = [], [], 0
    if ids:
        yield ids, texts


def _encode_batches(model: PieceModel):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for doc_ids, texts in _turns(batches):
            pieces, bounds, same = encode_texts(encoder, texts)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(pieces, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(np.diff(bounds)), lists, pa.array(same, pa.bool_())], names=["doc_id", "n_pieces", "pieces", "decodes"]
            )

    return encode


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text with a SentencePiece model and decode it again.

    Returns ``doc_id, n_pieces, pieces`` (ids) and ``decodes``, whether the
    pieces give the text back; U+2581 in a text counts as a space, as in the
    model. Null and empty texts have no pieces. Repeated rows are encoded one
    by one; other columns are ignored. The model file is read by the driver.
    """
    texts = in_short_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_encode_batches(PieceModel.load(model_path)), "doc_id long, n_pieces long, pieces array<int>, decodes boolean")


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Pieces of the whole ``documents`` table."""
    return encode_documents(read_table(spark, source_dir, "documents"), model_path or default_model())
