"""Token files against the tokenizer itself. All texts are made up for the tests."""

from __future__ import annotations

import os
import unicodedata
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fairspark.llm import packing, token_files
from fairspark.llm.token_files import BLOCK_IDS, TokenFile, TokenFileWriter, from_planes, to_planes

SCHEMA = "doc_id bigint, text string, place string, record string, start string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("dtype", ["<u2", "<u4", "<u8"])
@pytest.mark.parametrize("count", [1, 7, 8, 1000])
def test_planes_are_reversible(plane_bits, dtype, count):
    top = np.iinfo(dtype).max
    values = np.random.default_rng(count).integers(0, top, count, dtype=dtype, endpoint=True)
    values[:2] = [top, 0][:count]
    planes = to_planes(values, plane_bits)
    assert len(planes) == values.dtype.itemsize * 8 // plane_bits
    assert (from_planes(planes, count, plane_bits) == values).all()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_any_range_of_a_file_can_be_read(plane_bits):
    rng = np.random.default_rng(3)
    sizes = [1, 3 * BLOCK_IDS + 5, 1, 70, BLOCK_IDS - 77]
    documents = [rng.integers(0, 50_000, n).astype("<u2") for n in sizes]
    writer = TokenFileWriter(0, np.dtype("<u2"), plane_bits)
    records = []
    for k, ids in enumerate(documents):
        writer.add(None if k == 0 else k, ids.tobytes())
        records += writer.full_blocks()
    content = b"".join(x + b"\n" for x in [*records, *writer.close()])
    file = TokenFile(content)
    whole = np.concatenate(documents)
    assert len(file) == len(whole)
    assert file.documents[0] == [None, 1, 2, 3, 4]
    for a, b in [(0, 0), (0, 1), (5, BLOCK_IDS), (BLOCK_IDS - 1, 2 * BLOCK_IDS + 1), (len(whole) - 1, len(whole))]:
        assert (file.ids(a, b) == whole[a:b]).all()
    assert file.checksums() == [zlib.crc32(x.astype("<u4").tobytes()) for x in documents]
    with pytest.raises(ValueError, match="not a complete file"):
        TokenFile(content[:-20])


def test_files_hold_all_documents_in_order(spark, path, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TEXT_BYTES", 4000)
    texts = {k: f"Some words, number {k}. " * (k % 7) for k in range(200)}
    texts |= {5: None, 6: "", 7: "word " * 70_000, 8: "BELEDİYESİ, ANKARA <|endoftext|>"}
    rows = [(k, t, "clash", "clash", "clash") for k, t in texts.items()]
    rows += [(None, "unnamed", "", "", ""), (None, "unnamed", "", "", ""), (-3, "first", "", "", "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    folder = os.path.join(scratch_dir, "ids")
    token_files.write_token_files(table, path, folder)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    start = 0
    for row, (doc_id, text) in zip(got, [(r[0], r[1]) for r in sorted(rows, key=lambda r: (r[0] is not None, r[0]))], strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table_gives_no_rows(spark, path, scratch_dir):
    folder = os.path.join(scratch_dir, "none")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), path, folder)
    assert token_files.read_token_files(spark, folder).collect() == []


def test_letters_that_grow_when_normalised_keep_their_ids(path):
    letters = [
        c
        for c in map(chr, range(0x80, 0x30000))
        if c.isalpha() and (len(unicodedata.normalize("NFC", c).lower()) > 1 or c in "éßΣ日")
    ]
    assert "İ" in letters
    words, tokenizer = packing.WordTokenizer(path), Tokenizer.from_file(path)
    for text in [f"a{c}{marks} b" for c in letters for marks in (",", '."', "'s", "!?")]:
        assert np.frombuffer(words(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
