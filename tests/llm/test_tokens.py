"""Token counts, token files and pieces agree with the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from gridcast.llm.pieces import PieceEncoder, encode_documents
from gridcast.llm.token_counts import ByteMerges, token_counts
from gridcast.llm.token_files import read_token_files, token_file_index, write_token_files
from gridcast.session import fresh_dir

PARTS = ["a", "aa", "b", " ", "  ", "\n", "\t", "\x1c", "\xa0", "\x85", "\x00", "é", "ß", "é", "日本", "　", "'s", "1", "23",
         "½", "!", "!!", "<|endoftext|>", "</s>", "▁", "ﬁ", "​", "😀", "the", " the", "ing", "\r\n", "_"]


def made_up_texts(count):
    """Made-up texts of pieces that tokenizers treat differently."""
    rng = random.Random(9)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(count)]
    return [None, "", " ", "a" * 3000, "ab" * 2000, "word " * 20_000, *texts]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, -1, "extra") for i, t in enumerate(made_up_texts(400))]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string").repartition(5)


def test_counts_match_the_library(docs, folder):
    path = f"{folder}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in token_counts(docs, path, limit=20).collect():
        text = texts[row["doc_id"]]
        size = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(row)[1:] == (len(text.encode()), size, size > 20)
    assert token_counts(docs.limit(0), path).count() == 0


def test_other_tokenizers_are_refused(folder):
    with pytest.raises(ValueError, match="byte-level"):
        ByteMerges(f"{folder}/word_bpe_49k.json")


def test_token_files_hold_every_id(spark, docs, folder):
    path = f"{folder}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    out = fresh_dir(spark, "token-file-test")
    write_token_files(docs, path, out, end_id=2)
    start = 0
    stored = {r["doc_id"]: r["ids"] for r in read_token_files(spark, out).collect()}
    index = {r["doc_id"]: tuple(r)[1:] for r in token_file_index(spark, out).collect()}
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        assert stored[row["doc_id"]] == ids
        assert index[row["doc_id"]] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    with pytest.raises(Exception, match="(?i)exists"):
        write_token_files(docs, path, out, end_id=2)
    empty = fresh_dir(spark, "token-file-test")
    write_token_files(docs.limit(0), path, empty, end_id=2)
    assert token_file_index(spark, empty).count() == 0


def check_pieces(path, texts):
    encoder = PieceEncoder(path)
    library = encoder.model
    for text, (ids, ends) in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(text)
        for piece, end in zip(library.encode(text, return_type="proto").pieces, ends.tolist(), strict=True):
            # the library gives all bytes of a character that has no piece to the last one
            assert library.is_byte(piece.id) or end == piece.end


def test_pieces_and_their_places(folder):
    check_pieces(f"{folder}/piece_bpe_32k.model", [t or "" for t in made_up_texts(2000)])


def test_pieces_behind_a_character_map(folder, tmp_path):
    """The same vocabulary behind the library's own compiled normalisation rules."""
    model, rules = sentencepiece_model_pb2.ModelProto(), sentencepiece_model_pb2.ModelProto()
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        model.ParseFromString(file.read())
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    model.normalizer_spec.CopyFrom(rules.normalizer_spec)
    path = tmp_path / "mapped.model"
    path.write_bytes(model.SerializeToString())
    check_pieces(str(path), [t or "" for t in made_up_texts(1000)])


def test_documents_round_trip(docs, folder):
    path = f"{folder}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in encode_documents(docs, path, decode=True).collect():
        text = texts[row["doc_id"]]
        ids = library.encode(text, add_eos=True)
        assert row["ids"] == ids and row["ends"][-1] == len(text.encode())
        assert hashlib.sha256(row["decoded"].encode()).digest() == hashlib.sha256(library.decode(ids).encode()).digest()
    assert encode_documents(docs.limit(0), path).count() == 0


def test_a_filter_on_documents_skips_most_of_the_files(spark, folder):
    """Every second number is a document, so that an odd one within the range is ruled out by the Bloom filter alone."""
    docs = spark.range(20_000).selectExpr("2 * id as doc_id", "concat('word ', id) as text").coalesce(1)
    out = fresh_dir(spark, "token-files-test")
    write_token_files(docs, f"{folder}/byte_bpe_50k.json", out, end_id=2)

    def rows_read(doc_id):
        found = read_token_files(spark, out).where(f"doc_id = {doc_id}").select("doc_id", "n_tokens")
        plan = found._jdf.queryExecution().executedPlan()
        count = len(plan.executeCollectPublic())
        return count, plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    count, read = rows_read(20_000)
    assert count == 1 and read <= 2000
    assert rows_read(20_001) == (0, 0)
