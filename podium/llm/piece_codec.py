"""Text to piece ids and back, for SentencePiece models that merge (BPE) and fall back to bytes.

The model is compiled into a weighted transducer. Its first stage is the
normaliser: a leading space is added and spaces become the mark ``▁``. Its
second has an arc for each piece and, for characters without one, an arc that
spells their UTF-8 bytes. A merging model ranks merges, not paths, so an arc's
weight depends on the arc before it, which the state remembers: one, or
infinite if merging would have joined parts of the two pieces across their
border. The shortest path through text and transducer then gives the ids that
merging gives.

Paths are searched word by word, because no piece has a space after another
character. A run of spaces takes the longest pieces of spaces, as those merge
last and from the left.

A null or empty text has no ids and decodes to an empty text. Decoding returns
the text itself, except that a ``▁`` in it comes back as a space. Repeated rows
are encoded each, other columns are left out, and an empty table gives an empty
result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from podium.llm.common import map_batches
from podium.sources.tables import scan_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Words and pairs of pieces that a worker remembers, and the longest word among them.
CACHED = 400_000
LONGEST_CACHED = 64
# Signs that no piece has behind a letter, so that they can be searched apart from the word before them.
TRAILING_SIGNS = ".,;:!?*$%&#|"


class PieceTransducer(dict):
    """Ids of a word with the spaces before it, as little-endian 32-bit integers; each usual word is searched once."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import sentencepiece_model_pb2 as formats

        model = formats.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        kinds, rules = formats.ModelProto.SentencePiece, model.normalizer_spec
        plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
        if model.trainer_spec.model_type != formats.TrainerSpec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError(f"{model_file}: only merging models with byte fallback are supported")
        if rules.precompiled_charsmap or not plain:
            raise ValueError(f"{model_file}: only normalisers that mark spaces and add a leading one are supported")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        across = re.compile(f"[^{SPACE}]{SPACE}|\n|[A-Za-z][{re.escape(TRAILING_SIGNS)}]")
        if any(map(across.search, self.ids)):
            raise ValueError(f"{model_file}: pieces across words, lines or closing signs are not supported")
        self.rank = {p: -model.pieces[i].score for p, i in self.ids.items() if len(p) > 1 and p.strip(SPACE)}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.spaces = sorted((len(p) for p in self.ids if not p.strip(SPACE)), reverse=True)
        self.longest = max(map(len, self.ids))
        self.parts = lru_cache(None)(self._parts)  # at most one entry for each piece
        self.weight = lru_cache(CACHED)(self._weight)
        self.surface = [b""] * len(model.pieces)
        for piece, i in self.ids.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.surface[i] = bytes([byte])

    def _parts(self, piece: str) -> list[str]:
        """The two pieces whose merge made this one: its shortest path over pieces merged earlier."""
        return self.shortest_path(piece, self.rank[piece])

    def _weight(self, left: str, right: str, due: float) -> float:
        """One if the merges ranked before ``due`` leave these neighbours apart, else infinite.

        Goes back through the merges that made them, the latest first. While
        two parts met at the border, the merge of both must not have been due
        before the merge that in fact came next.
        """
        leftmost = True
        while True:
            across = self.rank.get(left + right, inf)
            if across < due or (across == due and not leftmost):
                return inf
            made_left, made_right = self.rank.get(left, -inf), self.rank.get(right, -inf)
            if made_left == made_right == -inf:
                return 1
            leftmost = made_left > made_right
            due = max(made_left, made_right)
            if leftmost:
                left = self.parts(left)[-1]
            else:
                right = self.parts(right)[0]

    def shortest_path(self, word: str, before: float = inf) -> list[str]:
        """Pieces of the cheapest path through a word, using merges ranked before the given one."""
        rank, weight = self.rank, self.weight
        cost, last = [0.0] + [inf] * len(word), [""] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                if start < end - 1 and (piece not in rank or rank[piece] >= before):
                    continue
                step = cost[start] + (weight(last[start], piece, before) if start else 1)
                if step < inf:  # merging has one result, so no other path to this place is finite
                    cost[end], last[end] = step, piece
                    break
        if cost[-1] == inf:
            raise ValueError(f"no merges lead to {word[:LONGEST_CACHED]!r}")
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _run(self, length: int) -> list[int]:
        ids = []
        for n in self.spaces:
            ids += [self.ids[SPACE * n]] * (length // n)
            length %= n
        return ids

    def __missing__(self, key: str) -> bytes:
        core = key.rstrip(TRAILING_SIGNS)
        if core != key and core[-1:].isascii() and core[-1:].isalpha():
            return self[core] + self[key[len(core) :]]
        word = key.lstrip(" ")
        spaces = len(key) - len(word)
        path = self.shortest_path(SPACE * (spaces > 0 and word > "") + word)
        if spaces and path and path[0] != SPACE:
            spaces -= 1  # the last space is part of the first piece
        elif spaces:
            path = path[1:]
        ids = self._run(spaces)
        for piece in path:
            ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
        found = np.array(ids, "<i4").tobytes()
        if len(key) <= LONGEST_CACHED:
            if len(self) >= CACHED:
                self.clear()
            self[key] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        words = re.findall(r"\n| *[^ \n]+| +", " " + text.replace(SPACE, " ")) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, words)), "<i4")

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.surface.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(1)
def transducer(model_file: str) -> PieceTransducer:
    """The worker's compiled model, kept between its tasks."""
    return PieceTransducer(model_file)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the piece ids of each text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = transducer(model_file)
        for batch in batches:
            ids = [codec.encode(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return map_batches(docs.select("doc_id", "text"), work, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, the piece ids and the text they stand for; null ids give an empty text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = transducer(model_file)
        for batch in batches:
            texts = [codec.decode(ids.as_py() or []) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return map_batches(encoded.select("doc_id", "ids"), work, "doc_id long, ids array<int>, text string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document as piece ids, with the text decoded from them."""
    return decode(encode(scan_table(spark, root, "documents"), default_model()), default_model())
