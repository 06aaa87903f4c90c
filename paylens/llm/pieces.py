"""SentencePiece encoding and decoding with the best-scoring segmentation.

A text is cut into the vocabulary's pieces so that the sum of their scores is largest. No piece
goes on after a word's end, so words are segmented on their own and remembered. Giant texts are
split into chunks that tasks handle independently: each chunk yields a matrix with its best score for every way
to enter and leave it, the matrices of a text are multiplied in the (max, +) sense to find where the
best path crosses chunks, and then each chunk is traced back on its own.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.texts import bounded, utf8, write_once

#: How much worse than the worst piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0
#: Texts of more characters are giant and split into chunks of as many.
CHUNK = 1 << 15
#: Words whose pieces a Python worker remembers, for all its tasks.
REMEMBERED = 1_000_000
_WORDS = re.compile(" *[^ ]+| +")
_END = re.compile("[^ ](?= )")
_NONE = float("-inf")


@dataclass
class Vocabulary:
    """Pieces with their ids and scores; a piece holds spaces as such. ``as_bytes`` has the text of every id."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    as_bytes: list[bytes]
    #: Score of each piece, null for what only begins pieces.
    begun: dict[str, float | None] = field(init=False)
    longest: int = field(init=False)
    unknown: float = field(init=False)

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)
        self.unknown = min((s for _, s in self.pieces.values()), default=0.0) - UNKNOWN_PENALTY
        self.begun = {p[:i]: None for p in self.pieces for i in range(1, len(p))}
        self.begun.update((p, s) for p, (_, s) in self.pieces.items())
        if any(" " in p.lstrip(" ") for p in self.pieces):
            raise ValueError("a piece of this vocabulary spans two words")

    @staticmethod
    def load(path: str) -> Vocabulary:
        """Reads a SentencePiece model file. It needs byte fallback, so that every text can be encoded."""
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        pieces, byte_ids, as_bytes = {}, [-1] * 256, []
        for i, p in enumerate(model.pieces):
            text = p.piece.replace("▁", " ")
            as_bytes.append(text.encode() if p.type == kinds.NORMAL else b"")
            if p.type == kinds.NORMAL:
                pieces[text] = i, p.score
            elif p.type == kinds.BYTE:
                byte = int(p.piece[3:-1], 16)
                byte_ids[byte], as_bytes[i] = i, bytes([byte])
        if min(byte_ids) < 0:
            raise ValueError(f"{path} has no byte fallback")
        return Vocabulary(pieces, byte_ids, as_bytes)

    def paths(self, text: str, begin: int, upto: int) -> tuple[list[float], list[int]]:
        """For each place of ``text`` the best score of a path from ``begin`` and where its last piece starts.

        Pieces start before ``upto`` and may end behind it. Of equal scores the longer last piece wins.
        """
        n = len(text)
        best, back, get = [_NONE] * (n + 1), [-1] * (n + 1), self.begun.get
        best[begin] = 0.0
        for i in range(begin, min(upto, n)):
            here = best[i]
            if here == _NONE:
                continue
            for j in range(i + 1, n + 1):
                score = get(text[i:j], False)
                if score is False:
                    break
                if score is not None and here + score > best[j]:
                    best[j], back[j] = here + score, i
            if get(text[i]) is None and here + self.unknown > best[i + 1]:
                best[i + 1], back[i + 1] = here + self.unknown, i
        return best, back

    def trace(self, text: str, back: list[int], end: int, begin: int = 0) -> list[int]:
        """Ids of the path that ends at ``end``."""
        out: list[int] = []
        while end > begin:
            start = back[end]
            found = self.pieces.get(text[start:end])
            out += [found[0]] if found else [self.byte_ids[b] for b in reversed(text[start:end].encode())]
            end = start
        return out[::-1]

    def encode(self, text: str, remembered: dict[str, bytes]) -> bytes:
        """Ids of the pieces of ``text``, four bytes each."""
        out = []
        for word in _WORDS.findall(text):
            ids = remembered.get(word)
            if ids is None:
                ids = array("i", self.trace(word, self.paths(word, 0, len(word))[1], len(word))).tobytes()
                if len(word) <= 64:
                    remembered[word] = ids
            out.append(ids)
        return b"".join(out)

    def cuts(self, text: str, size: int) -> tuple[int, int]:
        """The first and last word's end in a chunk that every path passes, whatever its entry and exit."""
        first = _END.search(text, self.longest, size)
        last = max(text.rfind(" ", 0, size), 0)
        while last and text[last - 1] == " ":
            last -= 1
        return (first.end(), last) if first and first.end() <= last else (size, size)

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best score of a chunk of ``size`` characters for each entry (rows) and exit (columns).

        An entry is how many characters belong to a piece begun before the chunk, an exit how many
        the last piece takes from the next one, which ``text`` shows behind ``size``. What lies
        between the cuts adds the same to all of them and is left out.
        """
        first, last = self.cuts(text, size)
        tail = self.paths(text[last:], 0, size - last)[0][size - last :][: self.longest] if last < size else None
        out = np.full((self.longest, self.longest), _NONE)
        for i in range(min(self.longest, size + 1)):
            if tail is None:
                best = self.paths(text, i, size)[0][size : size + self.longest]
            else:
                best = self.paths(text[:first], i, first)[0][first] + np.array(tail)
            out[i, : len(best)] = best
        return out

    def between(self, text: str, size: int, enter: int, leave: int, remembered: dict[str, bytes]) -> bytes:
        """Ids of a chunk on the best path that enters and leaves it at these characters."""
        first, last = self.cuts(text, size)
        if last == size:
            return array("i", self.trace(text, self.paths(text, enter, size)[1], size + leave, enter)).tobytes()
        head = self.trace(text, self.paths(text[:first], enter, first)[1], first, enter)
        rest = text[last : size + leave]
        tail = self.trace(rest, self.paths(rest, 0, size - last)[1], len(rest))
        return array("i", head).tobytes() + self.encode(text[first:last], remembered) + array("i", tail).tobytes()


_remembered: dict[str, bytes] = {}
_remembered_for: list[int] = []


def _memory(vocabulary: Vocabulary) -> dict[str, bytes]:
    """This worker's remembered words, emptied for another vocabulary or when there are too many."""
    name = hash((len(vocabulary.pieces), vocabulary.as_bytes[-1], vocabulary.unknown))
    if _remembered_for != [name] or len(_remembered) > REMEMBERED:
        _remembered.clear()
        _remembered_for[:] = [name]
    return _remembered


def _lists(ids: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(x) // 4 for x in ids)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _chunk_starts(text: str, size: int) -> list[int]:
    """Where chunks of ``size`` characters at most begin: at a word's end if there is one, else within a giant word.

    So a word is segmented alike in all texts, and a giant one from its own beginning.
    """
    starts = [0]
    while starts[-1] + size < len(text):
        begin, cut = starts[-1], text.rfind(" ", starts[-1] + 1, starts[-1] + size + 1)
        while cut > begin and text[cut - 1] == " ":
            cut -= 1
        starts.append(cut if cut > begin else begin + size)
    return starts


def _crossings(chunks: pd.DataFrame) -> pd.DataFrame:
    """Where the best path of one text enters and leaves each chunk, from the chunks' matrices."""
    chunks = chunks.sort_values("chunk")
    width = round(len(chunks["matrix"].iloc[0]) ** 0.5)
    matrices = [np.reshape(m, (width, width)) for m in chunks["matrix"]]
    reached = [np.where(np.arange(width) == 0, 0.0, _NONE)]
    for m in matrices:
        reached.append((reached[-1][:, None] + m).max(axis=0))
    leave, out = 0, []
    for before, m in zip(reached[-2::-1], reversed(matrices), strict=True):
        enter = int((before + m[:, leave]).argmax())
        out.append((enter, leave))
        leave = enter
    return chunks[["row", "chunk"]].assign(enter=[e for e, _ in out[::-1]], leave=[x for _, x in out[::-1]])


def _giant_pieces(texts: DataFrame, vocabulary: Vocabulary, chunk: int) -> DataFrame:
    """``(row, pieces)`` for ``texts (row, text)``, by the parallel scan over chunks."""
    ahead = vocabulary.longest - 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
                full = " " + text.decode()
                starts = _chunk_starts(full, chunk)
                yield pa.record_batch({"row": pa.array([row] * len(starts)), "chunk": pa.array(starts),
                                       "size": pa.array(np.diff([*starts, len(full)])),
                                       "part": pa.array([full[a : b + ahead] for a, b in zip(starts, [*starts[1:], len(full)], strict=True)])})

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vocabulary.transfer(t, n).ravel() for t, n in zip(batch.column("part").to_pylist(), batch.column("size").to_pylist(), strict=True)]
            yield pa.record_batch({"row": batch.column("row"), "chunk": batch.column("chunk"), "matrix": pa.array(found, pa.list_(pa.float64()))})

    def traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = _memory(vocabulary)
        for batch in batches:
            ids = [vocabulary.between(r["part"], r["size"], r["enter"], r["leave"], remembered) for r in batch.to_pylist()]
            yield pa.record_batch({"row": batch.column("row"), "chunk": batch.column("chunk"), "ids": _lists(ids)})

    parts = texts.mapInArrow(split, "row long, chunk long, size long, part string")
    parts = write_once(parts.repartition("row", "chunk"), "chunks")
    crossings = (parts.mapInArrow(matrices, "row long, chunk long, matrix array<double>")
                 .groupBy("row").applyInPandas(_crossings, "row long, chunk long, enter long, leave long"))
    ids = parts.join(crossings, ["row", "chunk"]).mapInArrow(traced, "row long, chunk long, ids array<int>")
    return ids.groupBy("row").agg(F.flatten(F.sort_array(F.collect_list(F.struct("chunk", "ids")))["ids"]).alias("pieces"))


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """The same rows with ``pieces``, the ids of the best segmentation.

    As in SentencePiece, a text is led by a space that decoding takes away. Null and empty texts
    have no pieces. Characters without a piece, and the mark that model files write for a space, become bytes.
    An existing column ``pieces`` is replaced.
    """
    docs = docs.drop("pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = _memory(vocabulary)
        for batch in bounded(batches, "text"):
            ids = [vocabulary.encode(" " + t.decode(), remembered) if t else b"" for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc": batch.column("doc"), "pieces": _lists(ids)})

    size = F.length(F.coalesce(F.col(text_col), F.lit("")))
    packed = docs.select(F.struct(*docs.columns).alias("doc"), utf8(text_col).alias("text"), size.alias("size"))
    kind = packed.schema["doc"].dataType.simpleString()
    usual = packed.where(F.col("size") <= chunk).select("doc", "text").mapInArrow(run, f"doc {kind}, pieces array<int>")
    giants = write_once(packed.where(F.col("size") > chunk).withColumn("row", F.monotonically_increasing_id()), "giants")
    found = giants.join(_giant_pieces(giants.select("row", "text"), vocabulary, chunk), "row").select("doc", "pieces")
    return usual.union(found).select("doc.*", "pieces")


def decode(vocabulary: Vocabulary, column: str = "pieces"):
    """The text of a column of piece ids; null for null."""
    def run(pieces: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
        ids, offsets = pieces.flatten().to_numpy(), np.append(0, np.cumsum(sizes)).tolist()
        texts = [b"".join(map(vocabulary.as_bytes.__getitem__, ids[a:b].tolist()))[1:].decode(errors="replace") for a, b in zip(offsets, offsets[1:], strict=False)]
        return pa.array(texts, pa.string(), mask=pieces.is_null().to_numpy(zero_copy_only=False))

    return F.arrow_udf(run, "string")(F.col(column))


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
