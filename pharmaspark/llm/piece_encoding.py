"""SentencePiece encoding and decoding with work shared between words that begin alike.

Distinct marked words are sorted, which visits their prefix tree depth-first. The
forward state of a prefix (the last piece of its best segmentation) depends on the
prefix alone, so each word starts from the states it shares with the word before.

For a BPE model the best segmentation is the one that merging gives. It is the only one in
which every two adjacent pieces stay apart when merged on their own, so the forward
step takes the piece that fits the piece before it.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from pharmaspark.llm.pieces import SPACE, Vocabulary, model_bytes
from pharmaspark.llm.token_counts import REMEMBERED_WORDS, merged_spans
from pharmaspark.llm.words import slices
from pharmaspark.sources.tables import table


class Encoder:
    """Encodes words, remembering words and which pairs of pieces stay apart."""

    def __init__(self, model: bytes):
        self.vocabulary = Vocabulary(model)
        # Lengths of the pieces that end in the same two characters, longest first.
        lengths: dict[str, set[int]] = {}
        for piece in self.vocabulary.ids:
            lengths.setdefault(piece[-2:], {1}).add(len(piece))
        self.lengths = {ending: sorted(own, reverse=True) for ending, own in lengths.items()}
        self.size = self.vocabulary.library.get_piece_size()
        self.known: dict[str, bytes] = {}
        self.apart: dict[int, bool] = {}

    def _stay_apart(self, a: str, b: str) -> bool:
        ends = [end for end in merged_spans(a + b, self.vocabulary.ranks) if end]
        return ends == [len(a), len(a + b)][not a :]

    def learn(self, words: Iterable[str]) -> None:
        """Encode new words, depth-first through their shared prefixes."""
        find, apart, lengths, single, before = self.vocabulary.ids.get, self.apart, self.lengths.get, (1,), ""
        last: list[tuple[str, int] | None] = [("", self.size)]  # piece and identifier; characters outside the vocabulary have none
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                state = None
                for length in lengths(word[end - 2 : end] if end > 1 else word[:1], single):
                    start = end - length
                    if start < 0 or last[start] is None or (i := find(piece := word[start:end])) is None:
                        continue
                    previous, j = last[start]
                    fits = apart.get(pair := j * self.size + i)
                    if fits is None:
                        fits = apart[pair] = self._stay_apart(previous if j < self.size else "", piece)
                    if fits:
                        state = piece, i
                        break
                last.append(state or ((word[end - 1], self.size) if find(word[end - 1]) is None else None))
            before, end, ids = word, len(word), []
            while end:
                piece, i = last[end]
                ids += [i] if i < self.size else [self.vocabulary.bytes[b] for b in reversed(piece.encode())]
                end -= len(piece)
            self.known[word] = array("i", reversed(ids)).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The piece identifiers of each text."""
        for memory in (self.known, self.apart):
            if len(memory) > REMEMBERED_WORDS:
                memory.clear()
        marked = [self.vocabulary.marked(text) for text in texts]
        self.learn(word for word in set().union(*marked) if word not in self.known)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in marked]


def _encoding(model: bytes, text: str, ids: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in slices(batches, text):
            lists = encoder.encode(batch.column(text).to_pylist())
            offsets = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            values = pa.array(np.concatenate([*lists, np.zeros(0, np.int32)]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), values)], names=[*batch.schema.names, ids])

    return run


def _decoding(model: bytes, ids: str, text: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model)
        content = [b""] * vocabulary.library.get_piece_size()
        for piece, i in vocabulary.ids.items():
            content[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(vocabulary.bytes):
            content[i] = bytes([byte])
        for batch in batches:
            parts = list(map(content.__getitem__, batch.column(ids).flatten().to_numpy(zero_copy_only=False).tolist()))
            ends = np.cumsum(pc.fill_null(batch.column(ids).value_lengths(), 0).to_numpy(zero_copy_only=False)).tolist()
            texts = [b"".join(parts[a:b]).decode(errors="replace")[1:] for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text])

    return run


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add the column `ids`: each text's piece identifiers, without begin and end marks.

    They equal the SentencePiece library's for the same BPE model. A null text gives an
    empty list. All rows and other columns pass unchanged; a column named `ids` is replaced.
    """
    docs = docs.drop(ids)
    return docs.mapInArrow(_encoding(model, text, ids), StructType([*docs.schema, StructField(ids, ArrayType(IntegerType()))]))


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the column `text`: the text that each list of piece identifiers stands for.

    A null or empty list gives an empty text. Other columns pass unchanged; a column
    named `text` is replaced.
    """
    encoded = encoded.drop(text)
    return encoded.mapInArrow(_decoding(model, ids, text), StructType([*encoded.schema, StructField(text, StringType())]))


def encode_and_verify(docs: DataFrame, model: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, piece_ids, n_tokens and round_trip (whether decoding gives the text back) of every text.

    Encoding and decoding share one Python worker, so texts and pieces do not travel in between.
    """
    rows = docs.select(F.col(id).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decoding(model, "piece_ids", "decoded")(_encoding(model, "text", "piece_ids")(batches)):
            same = pc.equal(batch.column("decoded"), pc.fill_null(batch.column("text"), ""))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("piece_ids"), same], names=["key", "piece_ids", "round_trip"])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, piece_ids array<int>, round_trip boolean").select(
        F.col("key").alias(id), "piece_ids", F.size("piece_ids").cast("long").alias("n_tokens"), "round_trip")


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's piece identifiers, and whether decoding them gives its text back."""
    return encode_and_verify(table(spark, tables, "documents"), model_bytes())
