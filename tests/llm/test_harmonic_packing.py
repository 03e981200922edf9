"""Harmonic packing: every id exactly once, full sequences, ids as the tokenizers library gives them."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickscope.llm import harmonic_packing as hp

SCHEMA = "doc_id long, text string, ids string, offset long"


def packed(lengths, size, **options):
    """The sequences of documents that hold running numbers."""
    packer, rows = hp.HarmonicPacker(size, **options), []
    for doc, n in enumerate(lengths):
        rows += packer.add(doc, np.arange(n, dtype=np.uint32))
    return rows + list(packer.finish())


@pytest.mark.parametrize("size, classes", [(2048, 16), (2048, 4), (64, 8), (100, 5)])
def test_each_id_lies_in_one_piece(size, classes):
    rng = random.Random(size + classes)
    lengths = [0, 1, size, size - 1, size + 1, 5 * size + 3, *(rng.randint(1, 3 * size) for _ in range(500))]
    rows = packed(lengths, size, classes=classes)
    found = [np.zeros(n, int) for n in lengths]
    for row in rows:
        assert 0 < sum(len(p.ids) for p in row) <= size
        for p in row:
            assert p.ids.tolist() == list(range(p.start, p.start + len(p.ids))) and p.doc_tokens == lengths[p.doc_id]
            found[p.doc_id][p.start : p.start + len(p.ids)] += 1
    assert all((x == 1).all() for x in found)


def test_little_padding_and_few_cuts():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6, 1)) + 1 for _ in range(3000)]
    rows = packed(lengths, 2048)
    used = [sum(len(p.ids) for p in row) for row in rows]
    padded = sum(n if n.bit_count() == 1 else 2048 for n in used)
    assert sum(used) / padded > 0.99
    assert sum(map(len, rows)) < 4 * len(lengths)


def test_classes_have_a_fixed_number_of_pieces():
    for length in range(1, 2048):
        cuts = hp.cut_rest(length, 2048)
        assert sum(n for _, n in cuts) == length
        assert all((1 - hp.SLACK) * (2048 // k) <= n <= 2048 // k for k, n in cuts if k < hp.CLASSES)
        assert all(n <= 2048 // (hp.CLASSES - 1) for k, n in cuts if k == hp.CLASSES)


def test_packed_documents(spark):
    texts = [None, "", "One two", "One two", "<|endoftext|> is text", "x" * 30_000, "é ß 漢字 🙂 " * 900, "a word or two " * 3000]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA).repartition(2)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    pieces, ids = {}, set()
    for row in hp.pack_harmonically(docs).collect():
        held = np.frombuffer(row.ids, "<u4")
        assert len(held) == (row.n_tokens if row.n_tokens.bit_count() == 1 else 2048)
        assert (held[row.n_tokens :] == 50256).all() and row.offsets == [0, *np.cumsum(row.lengths)[:-1]]
        assert row.sequence_id not in ids
        ids.add(row.sequence_id)
        for doc, start, n, at, total in zip(row.doc_ids, row.starts, row.lengths, row.offsets, row.doc_tokens):
            assert total == len(want[doc])
            pieces.setdefault(doc, {})[start] = held[at : at + n].tolist()
    assert {doc: sum((p[s] for s in sorted(p)), []) for doc, p in pieces.items()} == want


def test_checksums_of_pieces(spark, tmp_path):
    from clickscope.llm import jobs

    spark.createDataFrame([(5, "One two", None, 1)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    (row, *more) = sorted(jobs.pack_by_classes(spark, str(tmp_path)).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = np.array([*library.encode("One two", add_special_tokens=False).ids, 1], "<u4")
    assert (row.doc_id, row.start, row.doc_tokens, row.offset) == (5, 0, 3, 0)
    assert row.ids_crc32 == zlib.crc32(ids[: row.length].tobytes()) and sum(r.length for r in [row, *more]) == 3


def test_no_documents(spark):
    assert not hp.pack_harmonically(spark.createDataFrame([], SCHEMA)).count()
