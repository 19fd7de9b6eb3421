"""The vocabulary of a SentencePiece BPE model, and the words its merges never cross."""

from __future__ import annotations

import os
import re

import sentencepiece

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
LATIN = "A-Za-zÀ-ɏ"
#: Ways to cut a marked text into words, finest first. The first that cuts no piece is used.
CUTS = (
    rf"{SPACE}*(?:[{LATIN}]+|[^{SPACE}\n{LATIN}]+)|{SPACE}+|\n",
    rf"{SPACE}*[^{SPACE}]+|{SPACE}+",
    r"(?s).+",
)


def model_bytes(path: str | None = None) -> bytes:
    """The model file's content; `path` defaults to the shipped model in `$TOKENIZER_DIR`."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class Vocabulary:
    """Pieces with their identifiers and merge ranks."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        plain = [i for i in ids if not (
            self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        order = sorted({-self.library.get_score(i) for i in plain})
        place = {score: n for n, score in enumerate(order)}
        self.ranks = {self.library.id_to_piece(i): place[-self.library.get_score(i)] for i in plain}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not self.library.is_byte(self.bytes[0]):
            raise ValueError("the model needs byte fallback")
        self.words = next(cut for cut in map(re.compile, CUTS) if all(map(cut.fullmatch, self.ids))).findall

    def marked(self, text: str | None) -> list[str]:
        """The normalised text's words, with spaces as marks."""
        return self.words(self.library.normalize(text)) if text else []
