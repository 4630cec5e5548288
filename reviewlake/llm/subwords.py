"""SentencePiece encoding with byte positions in the original text, and decoding.

Normalisation follows the model's compiled character map: at each place the longest
prefix that the map knows is replaced, and each normalised byte remembers which original
byte it came from, so every piece can be traced to the bytes that it stands for. No piece
of a model that splits at white space runs over a gap between words, so each distinct
word is encoded once and its pieces are reused.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
CACHED_WORDS = 400_000
_WORD = re.compile(" +[^ ]*")


class CharacterMap:
    """A model's compiled replacements: a double-array trie over UTF-8 and the texts it points to."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.texts = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of text[at:]."""
        if not self.units:
            return None
        found, node = None, 0
        node ^= self._offset(self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[end]:
                break
            leaf = self.units[node] >> 8 & 1
            node ^= self._offset(self.units[node])
            if leaf:
                start = self.units[node] & 0x7FFFFFFF
                found = end - at + 1, self.texts[start:self.texts.index(b"\0", start)]
        return found

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << (unit >> 6 & 8)


def normalise(text: bytes, characters: CharacterMap) -> tuple[bytes, np.ndarray]:
    """The normalised text and, for each of its bytes and its end, the original byte position."""
    if not characters.units:
        return _plain_spaces(text, np.arange(len(text) + 1))
    out, source, at = bytearray(), [], 0
    while at < len(text):
        length, new = characters.longest(text, at) or (0, b"")
        if not length:
            length = 1
            while at + length < len(text) and text[at + length] & 0xC0 == 0x80:
                length += 1
            new = text[at:at + length]
            source += range(at, at + length)
        else:
            source += [at] * len(new)
        out += new
        at += length
    return _plain_spaces(bytes(out), np.array([*source, len(text)]))


def _plain_spaces(text: bytes, source: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Take the model's own sign for a space as the space that it means."""
    mark = SPACE.encode()
    if mark not in text:
        return text, source
    keep = np.ones(len(source), bool)
    for found in re.finditer(mark, text):
        keep[found.start() + 1:found.end()] = False
    return text.replace(mark, b" "), source[keep]


class Encoder(NamedTuple):
    processor: sentencepiece.SentencePieceProcessor
    characters: CharacterMap
    sizes: np.ndarray  # normalised bytes of each piece
    words: dict[str, tuple[bytes, int]]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """The model at a local path; one copy for each Python worker."""
    with open(path, "rb") as file:
        raw = file.read()
    model = model_format.ModelProto()
    model.ParseFromString(raw)
    normal, trainer = model.normalizer_spec, model.trainer_spec
    if (not normal.add_dummy_prefix or normal.remove_extra_whitespaces or not normal.escape_whitespaces
            or trainer.treat_whitespace_as_suffix or any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces)):
        raise ValueError("the model must mark spaces in front of words, keep all of them, and have no piece that spans words")
    sizes = np.array([1 if p.type == p.BYTE else len(p.piece.replace(SPACE, " ").encode()) for p in model.pieces], np.int32)
    return Encoder(sentencepiece.SentencePieceProcessor(model_proto=raw), CharacterMap(normal.precompiled_charsmap), sizes, {})


def encode_text(encoder: Encoder, text: str) -> np.ndarray:
    """Ids of one normalised text, exactly as for the text as a whole."""
    if not text:
        return np.zeros(0, np.int32)
    plain = "  " not in text and text[0] != " " and text[-1] != " "
    words = text.split(" ") if plain else [w[1:] for w in _WORD.findall(" " + text)]
    known = encoder.words
    if new := [w for w in set(words) if w not in known]:
        if len(known) > CACHED_WORDS:
            known.clear()
            new = list(set(words))
        for word, ids in zip(new, encoder.processor.encode(new, num_threads=1), strict=True):
            known[word] = np.array(ids or [encoder.processor.piece_to_id(SPACE)], np.int32).tobytes()
    return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)


def piece_ends(encoder: Encoder, ids: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Original byte position at which each piece ends; the next one begins there.

    The space that the model puts in front of a text has no bytes of its own.
    """
    sizes = encoder.sizes[ids]
    unknown = ids == encoder.processor.unk_id()
    if unknown.any():  # only models without byte pieces: one unknown piece takes what is left
        sizes[np.flatnonzero(unknown)[0]] += len(source) - int(sizes.sum())
    return source[np.clip(np.cumsum(sizes) - 1, 0, len(source) - 1)].astype(np.int32)


def encode(docs: DataFrame, model_path: str, positions: bool = True) -> DataFrame:
    """(doc_id, ids, ends) of every whole text, without begin and end ids.

    ``ends`` has the byte of the original text at which each piece ends (null without
    ``positions``). Null and empty texts have no ids. ``model_path`` is read by Spark and
    sent to the executors.
    """
    name = _sent(docs, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(SparkFiles.get(name))
        for batch in batches:
            for ids, texts in _pieces(batch):
                all_ids, all_ends = [], []
                for text in texts:
                    normal, source = normalise(text, encoder.characters)
                    all_ids.append(encode_text(encoder, normal.decode()))
                    if positions:
                        all_ends.append(piece_ends(encoder, all_ids[-1], source))
                ends = _lists(all_ends) if positions else pa.nulls(len(ids), pa.list_(pa.int32()))
                yield pa.record_batch({"doc_id": ids, "ids": _lists(all_ids), "ends": ends})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, ends array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """The encoded table with ``text``, what its ``ids`` stand for. Null ids count as none."""
    name = _sent(encoded, model_path)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = load_encoder(SparkFiles.get(name)).processor
        for ids in batches:
            yield pa.array([processor.decode(x.values.to_numpy().tolist()) if x.is_valid else "" for x in ids], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return encoded.withColumn("text", F.arrow_udf(run, "string")("ids"))


def _sent(table: DataFrame, model_path: str) -> str:
    table.sparkSession.sparkContext.addFile(model_path)
    return model_path.rstrip("/").rpartition("/")[2]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int32), pa.int32()))


def _pieces(batch: pa.RecordBatch, size: int = 8_000_000) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """A batch in parts of about ``size`` bytes, so that results are sent on in time."""
    first, held, texts = 0, 0, []
    for row, text in enumerate(batch["text"]):
        texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
        held += len(texts[-1])
        if held >= size or row == batch.num_rows - 1:
            yield batch["doc_id"][first:row + 1], texts
            first, held, texts = row + 1, 0, []
