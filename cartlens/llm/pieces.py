"""SentencePiece BPE encoding in one pass over the text, and decoding.

For every prefix of a text there is exactly one token that its encoding ends
with. That token is found from the tokens that end there (an automaton lists
them) as the one whose pairing with the last token before it survives merging.
The table of last tokens then yields the encoding from the back. The work
grows with the length of the text, whatever merges it holds.

No token of a supported model has a space behind another character, so a text
can be cut before each run of spaces, and what short chunks became is remembered.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

SPACE = "▁"

_REMEMBERED_CHARS = 48
_REMEMBERED_CHUNKS = 250_000
_REMEMBERED_PAIRS = 300_000
_ROWS_AT_ONCE = 256


def _chunk_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Cuts a text where no piece reaches across.

    That is before a run of spaces, around characters that no piece holds, and
    between a letter and a sign that no piece has behind a letter. Numerals like
    a raised two count as letters in both places.
    """
    letter = re.compile(r"[^\W\d_]")
    signs = [c for c in map(chr, range(128)) if not c.isalnum() and c != "_"]
    held = set("".join(pieces))
    behind_letter = {b for piece in pieces for a, b in zip(piece, piece[1:]) if letter.match(a)}
    alone = re.escape("".join(c for c in signs if c not in held))
    after = re.escape("".join(c for c in signs if c not in behind_letter))
    return re.compile(
        f"[{alone}]|{SPACE}*[^\\W\\d_]+(?=[{after}])|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+"
        if alone and after else f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass(frozen=True)
class PieceModel:
    """Pieces of a BPE model in the order of their ids, with scores and kinds.

    A kind is ``text``, ``byte``, ``control`` or ``unknown``.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[str, ...]

    @cached_property
    def coder(self) -> PieceCoder:
        """What the coder remembers is freed with the model, once a worker turns to other jobs."""
        return PieceCoder(self)


def load_pieces(path: str) -> PieceModel:
    """Read a ``.model`` file: byte fallback, no text normalisation, a space put in front."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    kind = lambda i: ("control" if model.is_control(i) else "unknown" if model.is_unknown(i)
                      else "byte" if model.is_byte(i) else "text")
    found = PieceModel(tuple(map(model.id_to_piece, ids)), tuple(map(model.get_score, ids)), tuple(map(kind, ids)))
    if any(SPACE in p.lstrip(SPACE) for p in found.pieces):
        raise ValueError("pieces with a space behind another character are not supported")
    return found


class PieceCoder:
    """Encodes and decodes with a ``PieceModel``; lives inside one worker."""

    def __init__(self, model: PieceModel):
        import ahocorasick

        self.ids = {p: i for i, (p, k) in enumerate(zip(model.pieces, model.kinds)) if k == "text"}
        self.scores = {p: model.scores[i] for p, i in self.ids.items()}
        self.bytes = {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(model.pieces, model.kinds)) if k == "byte"}
        self.unknown = model.kinds.index("unknown") if "unknown" in model.kinds else 0
        self.endings = ahocorasick.Automaton()
        for piece in self.ids:
            self.endings.add_word(piece, (len(piece), piece))
        self.endings.make_automaton()
        #: For each token, which tokens may stand behind it; "" is the start of a text.
        self.behind: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.pairs = 0
        self.chunk = _chunk_pattern(self.ids)
        self.chunks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        surface = {"text": lambda p: p.replace(SPACE, " ").encode(), "control": lambda p: b"",
                   "unknown": lambda p: " ⁇ ".encode(), "byte": lambda p: bytes([int(p[3:5], 16)])}
        self.surfaces = [surface[k](p) for p, k in zip(model.pieces, model.kinds)]
        self.spaced = [p.startswith(SPACE) for p in model.pieces]

    def _survives(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` from its characters ends with these two tokens."""
        symbols = list(left + right)
        while True:
            best, at = None, -1
            for i in range(len(symbols) - 1):
                score = self.scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return symbols == [x for x in (left, right) if x]
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]

    def _tokens(self, chunk: str) -> list[str]:
        if self.pairs > _REMEMBERED_PAIRS:
            self.behind.clear()
            self.pairs = 0
        behind = self.behind
        last = [""]  # the last token of each prefix
        known = [behind[""]]  # and what may follow it
        done = 0
        for end, (size, piece) in self.endings.iter(chunk):  # longest first
            if end < done:
                continue
            while end > done:  # characters that no piece ends with are written as bytes
                last.append(chunk[done])
                known.append(behind[chunk[done]])
                done += 1
            start = end + 1 - size
            fits = known[start].get(piece)
            if fits is None:
                fits = known[start][piece] = self._survives(last[start], piece)
                self.pairs += 1
            if fits:
                last.append(piece)
                known.append(behind[piece])
                done += 1
        last.extend(chunk[done:])
        found, end = [], len(chunk)
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _chunk_ids(self, chunk: str) -> bytes:
        ids: list[int] = []
        for token in self._tokens(chunk):
            known = self.ids.get(token)
            if known is not None:
                ids.append(known)
            elif self.bytes:
                ids.extend(self.bytes[b] for b in token.encode("utf-8", "replace"))
            else:
                ids.append(self.unknown)
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self.chunk.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        wanted = set(chain.from_iterable(split))
        ids = {chunk: self.chunks.get(chunk) or self.older.get(chunk) for chunk in wanted}
        for chunk, found in ids.items():
            if found is None:
                ids[chunk] = self._chunk_ids(chunk)
        if len(self.chunks) > _REMEMBERED_CHUNKS:
            self.chunks, self.older = {}, self.chunks
        self.chunks.update((chunk, found) for chunk, found in ids.items() if len(chunk) <= _REMEMBERED_CHARS)
        return [np.frombuffer(b"".join(map(ids.__getitem__, chunks)), np.int32) for chunks in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; each byte that is not valid UTF-8 becomes U+FFFD."""
        ids = ids.tolist()
        raw = b"".join(map(self.surfaces.__getitem__, ids))
        if ids and self.spaced[ids[0]]:
            raw = raw[1:]
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return _decode_bytewise(raw)


def _decode_bytewise(raw: bytes) -> str:
    found, at = [], 0
    while at < len(raw):
        try:
            found.append(raw[at:].decode())
            break
        except UnicodeDecodeError as error:
            found.append(raw[at:at + error.start].decode() + "�")
            at += error.start + 1
    return "".join(found)


def encode_decode(documents: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """``documents`` with ``token_ids`` and ``decoded_text``, the text read back from the ids.

    Null texts count as empty; the empty text has no tokens. The model file is
    read once, where the job is started.
    """
    spark: SparkSession = documents.sparkSession
    model = spark.sparkContext.broadcast(load_pieces(model_path))  # one vocabulary, whatever the data

    texts = documents.drop("token_ids", "decoded_text", "_text").withColumn("_text", F.col(text_column).cast("string"))
    kept = texts.drop("_text")

    names = kept.columns + ["token_ids", "decoded_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = model.value.coder
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):  # ids take more room than their texts
                part = batch.slice(start, _ROWS_AT_ONCE)
                ids = coder.encode(part["_text"].to_pylist())
                columns = part.columns[:-1] + [
                    pa.array(ids, pa.list_(pa.int32())), pa.array([coder.decode(x) for x in ids], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = StructType(kept.schema.fields + [
        StructField("token_ids", ArrayType(IntegerType())), StructField("decoded_text", StringType())])
    return texts.mapInArrow(run, schema)
