import pyarrow as pa

from pharmaspark.llm.words import Words


def test_zero_bytes_make_other_words():
    words = ["a", "a\0", "a\0\0", "abcdefgh", "abcdefgh\0", "abcdefghabcdefgh", "abcdefghabcdefgh\0"]
    assert len(set(Words(pa.array([" ".join(words)])).hashes.tolist())) == len(words)
