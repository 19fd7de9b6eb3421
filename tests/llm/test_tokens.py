import pytest
import sentencepiece

from pharmaspark.llm.piece_encoding import decode_pieces, encode_texts
from pharmaspark.llm.pieces import model_bytes
from pharmaspark.llm.token_counts import count_tokens
from tests.llm.texts import corpus, frame

ODD = ["  two  spaces ", "<s> </s> <unk> <0x41>", "a\x00b", "naïve café — “quotes” 'tis", "🙂🙂 नमस्ते", "(((;;;)))...", "1234567 89",
       "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "can't won't l'été", "http://example.com/a?b=c&d", "\t\tif (x) {\n\t}\n", " "]


@pytest.fixture(scope="module")
def rows():
    some = corpus(9, 80)
    return some + [(len(some) + i, t, None, None, None) for i, t in enumerate(ODD)]


def test_counts_equal_the_library(spark, rows):
    library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    got = {r[0]: tuple(r)[1:] for r in count_tokens(frame(spark, rows), model_bytes(), limit=100).collect()}
    for i, text, *_ in rows:
        n = len(library.encode(text or ""))
        assert got[i] == (len((text or "").encode()), n, n > 100), text


def test_pieces_equal_the_library_and_decode_to_the_text(spark, rows):
    library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    encoded = encode_texts(frame(spark, rows), model_bytes())
    assert encoded.columns == ["doc_id", "text", "key", "count", "spans", "piece_ids"]
    for r in decode_pieces(encoded, model_bytes()).collect():
        assert r.piece_ids == library.encode(r.text or "")
        assert r.decoded == (r.text or "")


def test_empty_tables(spark):
    assert count_tokens(frame(spark, []), model_bytes()).count() == 0
    assert decode_pieces(encode_texts(frame(spark, []), model_bytes()), model_bytes()).count() == 0
