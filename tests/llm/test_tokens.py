import os
import random
import zlib

import numpy as np
import pytest

from panelcast.llm import byte_bpe, token_counts, token_files
from panelcast.llm.prefix_bpe import PrefixTable, Vocabulary
from panelcast.session import fresh_dir


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks(folder):
    return byte_bpe.rank_file(f"{folder}/byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def mixed_texts():
    rng = random.Random(1)
    made = ["".join(rng.choice("ab the  \n\t é語x1 's!?\x1c　▁<>|") for _ in range(rng.randint(0, 60))) for _ in range(1500)]
    return [*made, *(" " * k + "x" for k in range(40)), "", None, "a" * 300, "=-" * 90]


def test_byte_bpe_equals_the_library_and_decodes(spark, docs, no_docs, rows, ranks, mixed_texts):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    made = spark.createDataFrame(list(enumerate(mixed_texts)), "doc_id bigint, text string")
    for df, texts in ((docs, {r[0]: r[1] for r in rows}), (made, dict(enumerate(mixed_texts)))):
        found = byte_bpe.decode(byte_bpe.encode(df, ranks), ranks).collect()
        assert len(found) == df.count()
        for r in found:
            assert r.ids == library.encode_ordinary(texts[r.doc_id] or "")
            assert r.decoded.decode() == (texts[r.doc_id] or "")
        assert sorted(byte_bpe.round_trip(df, ranks).collect(), key=str) == sorted(found, key=str)
    assert byte_bpe.decode(byte_bpe.encode(no_docs, ranks), ranks).collect() == []
    assert byte_bpe.round_trip(no_docs, ranks).collect() == []


def test_prefix_table_follows_appends_and_edits(ranks):
    vocabulary = Vocabulary(byte_bpe.read_ranks(ranks))
    rng, text = random.Random(2), b"the beginning"
    table = PrefixTable(vocabulary, text)
    for _ in range(60):
        start = rng.randrange(len(text) + 1)
        stop, new = min(len(text), start + rng.randrange(4)), bytes(rng.choice(b"thein ga") for _ in range(rng.randrange(5)))
        text = text[:start] + new + text[stop:]
        table.replace(start, stop, new)
        table.append(b"ing")
        text += b"ing"
        end = rng.randrange(len(text) + 1)
        assert table.tokens() == vocabulary.merge(text)
        assert table.tokens(end) == vocabulary.merge(text[:end])
        assert table.counts()[end] == len(table.tokens(end))


def test_token_counts_equal_the_library(spark, docs, rows, no_docs, folder, mixed_texts):
    from sentencepiece import SentencePieceProcessor

    path = f"{folder}/piece_bpe_32k.model"
    library, pieces = SentencePieceProcessor(model_file=path), token_counts.read_pieces(path)
    made = spark.createDataFrame(list(enumerate(mixed_texts)), "doc_id bigint, text string")
    for df, texts in ((docs, {r[0]: r[1] for r in rows}), (made, dict(enumerate(mixed_texts)))):
        found = token_counts.count_tokens(df, pieces, limit=40).collect()
        assert len(found) == df.count()
        for r in found:
            text = texts[r.doc_id] or ""
            assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text)))
            assert r.over_limit == (r.n_tokens > 40)
            assert len(library.encode(text[: r.chars_within_limit])) <= 40
            assert r.over_limit or r.chars_within_limit == len(text)
    assert token_counts.count_tokens(no_docs, pieces).collect() == []


def test_token_files_round_trip(spark, docs, rows, no_docs, folder, monkeypatch):
    from tokenizers import Tokenizer

    path = f"{folder}/word_bpe_49k.json"
    library, out = Tokenizer.from_file(path), fresh_dir(spark, "token-test")
    content = open(path, encoding="utf-8").read()
    token_files.write_token_files(docs, content, out, end_id=2)
    start = 0
    found = token_files.read_token_files(spark, out).orderBy("start").collect()
    for r, (doc_id, text) in zip(found, sorted((r[:2] for r in rows), key=lambda r: r[0]), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, start, len(ids))
        assert zlib.crc32(r.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = fresh_dir(spark, "token-test")
    token_files.write_token_files(no_docs, content, empty, end_id=2)
    assert token_files.read_token_files(spark, empty).collect() == []


def test_grammar_reads_any_range():
    rng = np.random.default_rng(4)
    ids = np.concatenate([np.tile([7, 7, 7, 1, 2, 3], 300), rng.integers(0, 50, 4000), np.full(99, 7)]).astype(np.uint32)
    last = np.zeros(len(ids), bool)
    last[[5, 900, 901, len(ids) - 1]] = True
    symbols, ends, first, rules = token_files.compress(ids, last.copy())
    assert len(symbols) < len(ids) and ends.sum() == 4
    shard = token_files.Shard(first, rules.tobytes(), token_files.rule_lengths(first, rules).tobytes(), symbols.tobytes())
    for start, stop in ((0, len(ids)), (0, 1), (3, 3), (10, 1200), (len(ids) - 1, len(ids))):
        assert np.array_equal(shard.ids(start, stop), ids[start:stop])


def test_a_shard_is_read_whole():
    ids = np.tile(np.array([7, 7, 7, 1, 2, 3, 9], np.uint32), 300)
    last = np.zeros(len(ids), bool)
    last[[6, 7, 1000, len(ids) - 1]] = True
    symbols, ends, first, rules = token_files.compress(ids, last.copy())
    shard = token_files.Shard(first, rules.tobytes(), token_files.rule_lengths(first, rules).tobytes(), symbols.tobytes())
    assert np.array_equal(shard.all_ids(), ids)
    assert shard.counts(np.diff(np.flatnonzero(ends) + 1, prepend=0)).tolist() == [7, 1, 993, len(ids) - 1001]


def test_no_frequent_pair_is_left():
    ids = np.tile(np.arange(1000, dtype=np.uint32), 20)
    last = np.zeros(len(ids), bool)
    last[999::1000] = True
    symbols, ends, first, rules = token_files.compress(ids, last)
    assert len(symbols) == 20 and ends.all() and len(rules) == 999


def test_texts_that_begin_alike_share_their_prefix_table(ranks):
    class Counted(Vocabulary):
        passed = 0

        def extend(self, text, last):
            self.passed += len(text) + 1 - len(last)
            return super().extend(text, last)

    vocabulary = Counted(byte_bpe.read_ranks(ranks))
    words = [b"", b" think", b" thinking", b" thinkers", b" thinkers", b" thin", b"zebra", b""]
    assert list(vocabulary.encode_sorted(words)) == [vocabulary.merge(w) for w in words]
    assert vocabulary.passed == len(b" thinking" + b"ers" + b"zebra")
