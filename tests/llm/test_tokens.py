"""Token ids, token files and section counts against the tokenizers' own output."""

import os
import zlib

import numpy as np
import pytest
from adoption_mart.llm import encoding, token_files
from adoption_mart.llm.token_counts import allocate, section_token_counts
from adoption_mart.session import work_dir
from tokenizers import Tokenizer

TEXTS = ["", None, "one", "a  b", " a", "a ", "\n a b", "x <|endoftext|> y", "é ü  ", "it's 'st 'll \t q", "日本 語 🎉 x",
         "The same words, the same words.\nThe same words!", "a  b", "tab\t tab", "word " * 3000 + "end",
         "a\nb c", "a\n\nb c\n\n\nd", "a \nb", "a\n b", "a\r\nb c", "a\xa0\nb", "end\n", "x\ny<|endoftext|>\nz"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_encoder_equals_tokenizer(folder, monkeypatch):
    monkeypatch.setattr(encoding, "CACHED_WORDS", 4)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder, plain = encoding.TextEncoder(f"{folder}/{name}"), Tokenizer.from_file(f"{folder}/{name}")
        rng = np.random.default_rng(0)
        mixed = ["".join(rng.choice(list("ab'1é.\n\t\xa0") + [" "] * 4, 12)) for _ in range(3000)]
        for texts in (TEXTS, TEXTS[::-1], mixed, []):
            want = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
            assert [ids.tolist() for ids in encoder.encode(texts)] == want


def test_packing_round_trip():
    rng = np.random.default_rng(0)
    texts = [(rng.integers(0, 1 << 32, n) >> rng.integers(0, 32, n)).astype("<u4") for n in (0, 1, 3, 0, 4, 5, 1000, 0)]
    for some in (texts, [], *([values] for values in texts)):
        controls, data = token_files.pack(some)
        assert [len(control) for control in controls] == [(len(values) + 3) // 4 for values in some]
        assert token_files.unpack(controls, data, map(len, some)).tolist() == [x for values in some for x in values]
        for values, control, part in zip(some, controls, data):
            assert token_files.unpack([control], [part], [len(values)]).tolist() == values.tolist()


def test_files_hold_every_text(spark, folder):
    rows = [(i * 7 % len(TEXTS), text, 5) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    path = work_dir(spark, "test-token-files")
    token_files.write_token_files(docs, f"{folder}/byte_bpe_50k.json", path, 2)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_file_index(spark, path).collect()}
    plain, start, want = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), 0, {}
    for i, text, _ in sorted(rows, key=lambda row: row[0]):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == want
    empty = work_dir(spark, "test-token-files")
    token_files.write_token_files(docs.limit(0), f"{folder}/byte_bpe_50k.json", empty, 2)
    assert token_files.token_file_index(spark, empty).count() == 0


def test_boundary_tokens():
    # Tokens of 3, 4 and 2 bytes; sections begin at 0, 4 and 7.
    assert allocate(np.array([3, 4, 2]), np.array([0, 4, 7])).tolist() == [1, 1, 1]
    assert allocate(np.array([2]), np.array([0, 1])).tolist() == [1, 0]


def test_sections_add_up(spark, folder):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, section int")
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    plain.encode_special_tokens = True
    found = section_token_counts(docs, f"{folder}/byte_bpe_50k.tiktoken").toPandas()
    totals = found.groupby("doc_id")["n_tokens"].sum()
    for i, text in enumerate(TEXTS):
        assert totals[i] == len(plain.encode(text or "", add_special_tokens=False).ids)
        lines = (text or "").splitlines(keepends=True) if "\n" in (text or "") else [text or ""]
        assert found[found.doc_id == i].sort_values("section").n_bytes.tolist() == [len(x.encode()) for x in lines]
