"""SentencePiece encoding and decoding inside a task, with the words met before kept in memory."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
#: Words a worker keeps, and the longest one worth keeping. The first words met hold the frequent ones.
KEPT_WORDS, KEPT_CHARS = 60_000, 64

_SEGMENT = re.compile(" +[^ ]+| +")
_LOADED: dict[str, Pieces] = {}


def default_model() -> str:
    """The vocabulary file used unless a call names another."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """The pieces of one model file.

    ``ids`` gives what the library's ``encode`` gives for the whole text. No
    piece of the vocabularies accepted here holds a space after another
    character, so no merge crosses the start of a word and each word can be
    encoded alone, once.
    """

    def __init__(self, proto: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(proto)
        norm = model.normalizer_spec
        if norm.name != "identity" or norm.remove_extra_whitespaces or not (norm.add_dummy_prefix and norm.escape_whitespaces):
            raise ValueError("only models that leave the text as it is, but for spaces, are supported")
        norm.add_dummy_prefix = False  # added here, so that a text can be encoded in parts
        self.encoder = SentencePieceProcessor(model_proto=model.SerializeToString())
        kinds = model.SentencePiece
        self.pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces):
            raise ValueError("a piece of this model spans two words")
        self.longest = max(map(len, self.pieces))
        self.starts = np.array([p.piece.startswith(SPACE) for p in model.pieces])
        self.is_byte = np.array([p.type == kinds.BYTE for p in model.pieces])
        self.bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL
                      else b"" for p in model.pieces]
        self.words: dict[str, bytes] = {}

    @staticmethod
    def load(proto: bytes) -> Pieces:
        """The model of ``proto``, loaded once a process."""
        key = hashlib.sha256(proto).hexdigest()
        if key not in _LOADED:
            _LOADED[key] = Pieces(proto)
        return _LOADED[key]

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for null and for an empty text."""
        return self.part(" " + text) if text else np.empty(0, np.int32)

    def part(self, text: str) -> np.ndarray:
        """The ids of a part of a text that is preceded by nothing the encoder should add."""
        text = text.replace(SPACE, " ")
        head, space, rest = text.partition(" ")
        words = rest.split(" ") if space else []
        if "" in words:
            words = [s[1:] for s in _SEGMENT.findall(space + rest)]
        new = list(set(words).difference(self.words))
        if new:
            self.words.update(zip(new, self._encoded(new)))
        out = b"".join(map(self.words.__getitem__, words))
        room = KEPT_WORDS - len(self.words)
        for w in new:
            if room < 0 or len(w) > KEPT_CHARS:
                del self.words[w]
        if head:
            out = np.array(self.encoder.encode(head), np.int32).tobytes() + out
        return np.frombuffer(out, np.int32)

    def _encoded(self, words: list[str]) -> list[bytes]:
        """The ids of each word after one space; encoded in one go, as every word starts a piece."""
        plain = [w for w in words if w and w[0] != " "]
        ids = np.array(self.encoder.encode(" " + " ".join(plain)) if plain else [], np.int32)
        ends = np.flatnonzero(self.starts[ids]).tolist() + [len(ids)]
        flat = ids.tobytes()
        done = dict(zip(plain, [flat[4 * a : 4 * b] for a, b in zip(ends, ends[1:])]))
        return [done[w] if w in done else np.array(self.encoder.encode(" " + w), np.int32).tobytes() for w in words]

    def text(self, ids) -> str:
        """The text that ``ids`` stand for."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def read_model(path: str | None = None) -> bytes:
    """The model file's content, which travels to the executors with the task."""
    with open(path or default_model(), "rb") as f:
        return f.read()
