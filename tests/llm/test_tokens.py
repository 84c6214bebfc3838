import os

from tokenizers import Tokenizer

from salesmart.llm.tokens import Encoder, context_totals, length_histogram, read_vocabulary
from tests.llm.texts import frame, prose

ODD = ["", " ", "  a  b ", "a\n b", "don't  stop", "a  b", "é 1234 56,7 !!", "x\x1c \x1cy", "end ", "文字 🙂 🙂", "a\x85\x85b", "a <|endoftext|> b<|endoftext|><|endoftext|>"]


def test_ids_equal_those_of_the_tokenizer_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = Encoder(read_vocabulary())
    spaces = [a + space * 12_000 + b for space in (" ", "\n", "\n \t", "\x85 ") for a in ("", "a") for b in ("", "b", "<|endoftext|>")]
    for text in [*ODD, prose(1, 300), *spaces, "a" + " " * 12_000 + "b" + "\n" * 12_000]:
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_a_million_spaces_are_encoded():
    assert Encoder(read_vocabulary()).encode("a" + " " * 1_000_000 + "b")[-2:] == [220, 275]


def test_totals_of_every_limit_match_the_documents(spark):
    texts = [None, "", *ODD, *(prose(i, 3 * i) for i in range(30)), prose(9, 9000), prose(9, 9000)]
    encoder = Encoder(read_vocabulary())
    lengths = [len(encoder.encode(text or "")) for text in texts]
    rows = context_totals(length_histogram(frame(spark, list(enumerate(texts))))).collect()
    assert {row.n_tokens for row in rows} == set(lengths)
    for row in rows:
        limit = row.n_tokens
        assert row.documents == lengths.count(limit)
        assert row.documents_longer == sum(n > limit for n in lengths)
        assert row.tokens_within == sum(n for n in lengths if n <= limit)
        assert row.tokens_truncated == sum(min(n, limit) for n in lengths)
        assert abs(row.share_within - sum(n <= limit for n in lengths) / len(lengths)) < 1e-12


def test_no_documents_no_limits(spark):
    assert context_totals(length_histogram(frame(spark, []))).collect() == []
