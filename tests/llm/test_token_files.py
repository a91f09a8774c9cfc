"""Token ids against the tokenizer itself, the range coder's round trip, and files of ids read back."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pricewise.llm import id_coder, id_files, token_ids
from pricewise.llm.token_ids import document_ids, text_slices

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANDOM = np.random.default_rng(5)
# made-up texts with characters that tokenizers treat in their own ways
TEXTS = [
    None, "", " \n\t ", "Plain words, and MORE words.", "it's we'll 'tis rock'n'roll ''' l'été", "a1b22 3.14 $$$ end&&&",
    "É È ñandú STRASSE ß", "été ö! ́x", "İstanbul İ! ıI", "漢字 かな 한국어 한",
    "a b c\x1cd\x85e", "😀 👩‍👩‍👧 <|endoftext|> </w>", "क़! K Ω. ﬁ ½ ² x²y", "word " * 3000,
    "x" * 5000 + "," + "y" * 300,
]


@pytest.fixture(scope="module")
def tokenizer():
    own = Tokenizer.from_file(TOKENIZER_FILE)
    own.encode_special_tokens = True
    return own


def test_ids_equal_those_of_the_tokenizer(tokenizer):
    for at, texts in text_slices(pa.array(TEXTS), limit=40):
        ids, bounds = document_ids(texts, TOKENIZER_FILE, 7)
        for i, text in enumerate(texts.to_pylist()):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7], (at, text)


def test_words_of_earlier_texts_are_not_encoded_again(monkeypatch):
    encoder, words = token_ids.WordEncoder(TOKENIZER_FILE), pa.array(["plain", "été", "3", "words", ",!"], pa.large_string())
    first = [x.tolist() for x in encoder.words(words)]
    for name in ("each", "letters"):
        own = getattr(encoder, name)
        monkeypatch.setattr(encoder, name, lambda *args, own=own: seen.extend(args[-1]) or own(*args))
    seen = []
    assert [x.tolist() for x in encoder.words(words)] == first
    assert seen == []
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 6)
    more = pa.array(["words", "new", "plain", "newer"], pa.large_string())
    for _ in range(2):  # now only the words of the last call are remembered
        ids, lengths = encoder.words(more)
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [encoder.each([w])[0].tolist() for w in more.to_pylist()]
    assert encoder.known.to_pylist() == more.to_pylist()


@pytest.mark.parametrize("lengths", [[1], [2, 1, 1], [63, 64, 65, 193, 4096, 4096, 700]])
@pytest.mark.parametrize("largest", [1, 2, 300, 50_000, 2 ** 32])
def test_coded_blocks_give_their_ids_again(lengths, largest):
    blocks = [(RANDOM.random(n) ** 4 * largest).astype(np.uint32) for n in lengths]
    coded = id_coder.encode(blocks)
    assert all(np.array_equal(a, b) for a, b in zip(id_coder.decode(coded), blocks))
    assert all(np.array_equal(id_coder.decode([a])[0], b) for a, b in zip(coded, blocks))  # each one alone


def test_coded_blocks_keep_their_format():
    ids = (np.arange(3000, dtype=np.uint32) ** 2 % 997 * 50) // (1 + np.arange(3000, dtype=np.uint32) % 3)
    assert [zlib.crc32(block) for block in id_coder.encode([ids, ids[:70], ids[:1]])] == [25154794, 2122969716, 1433482640]


def test_predictions_shorten_repeated_and_skewed_ids():
    def size(ids):
        return 8 * len(id_coder.encode([ids.astype(np.uint32)])[0]) / len(ids)

    assert size(np.tile(RANDOM.integers(0, 50_000, 100), 40)) < 3  # 16 without any prediction
    skewed = np.minimum(RANDOM.zipf(1.5, 4096), 50_000)
    assert size(skewed) < 0.75 * np.log2(len(np.unique(skewed)))  # places in a list without frequencies take more


def test_a_damaged_block_is_refused():
    good, bad = id_coder.encode([np.arange(50, dtype=np.uint32), np.arange(90, dtype=np.uint32)])
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode([good, bad[:-1] + bytes([bad[-1] ^ 1])])
    assert id_coder.decode([good])[0].tolist() == list(range(50))


def test_files_hold_all_documents_in_order(spark, tokenizer, tmp_path):
    rows = [(3 * i, text) for i, text in enumerate(TEXTS)] + [(9, TEXTS[3])] * 2 + [(None, "no id"), (1, "spam " * 20_000)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, ids string, start int").repartition(5)
    id_files.write_ids(docs, str(tmp_path / "ids"), TOKENIZER_FILE)
    read = sorted(id_files.read_ids(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in read] == [i for i, _ in want]
    start = 0
    for row, (_, text) in zip(read, want):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32, row.ids) == (start, len(ids), zlib.crc32(ids.tobytes()), ids.tobytes())
        start += len(ids)
    # each block in a part of its own: documents of several blocks are put together, and nothing else changes
    blocks = spark.read.parquet(str(tmp_path / "ids"))
    blocks.repartitionByRange(60, "shard", "first").write.parquet(str(tmp_path / "apart"))
    for path in ("ids", "apart"):
        sums = id_files.read_ids(spark, str(tmp_path / path), keep_ids=False).collect()
        assert sorted((r.start, r.ids_crc32) for r in sums) == [(r.start, r.ids_crc32) for r in read]
    id_files.write_ids(docs.where("false"), str(tmp_path / "none"), TOKENIZER_FILE)
    assert id_files.read_ids(spark, str(tmp_path / "none")).count() == 0


def test_waiting_ids_are_written_block_by_block(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"a{i} b " * 700) for i in range(40)], "doc_id long, text string").coalesce(1)
    id_files.write_ids(docs, str(tmp_path / "ids"), TOKENIZER_FILE)
    sizes = [r.n_ids for r in spark.read.parquet(str(tmp_path / "ids")).orderBy("shard", "first").collect()]
    assert sum(sizes) == id_files.read_ids(spark, str(tmp_path / "ids")).groupBy().sum("n_tokens").first()[0]
    assert max(sizes) == id_coder.BLOCK_IDS
