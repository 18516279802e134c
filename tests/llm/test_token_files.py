import json
import os
import random
import shutil
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cliptally.llm import token_files
from tests.llm.corpus import (
    long_text,
    edge_case_texts,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.support import to_multiset

EOS_TOKEN_ID = 2
ROWS = [(i * 3, generate_text(i, i % 40)) for i in range(400)]


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_round_trip(
    spark, path, rows, name="word_bpe_49k.json", eos_token_id=EOS_TOKEN_ID
):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    actual = token_files.read_token_files(spark, str(path)).orderBy("start").collect()
    assert to_multiset(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == to_multiset(
        (
            doc_id,
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id],
        )
        for doc_id, text in rows
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    end_offsets = accumulate(row.n_tokens for row in actual)
    assert [row.start + row.n_tokens for row in actual] == list(end_offsets)
    assert all(4 * row.n_tokens == len(row.ids) for row in actual)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a folder"
    shuffled = random.Random(1).sample(ROWS, len(ROWS))
    token_files.write_token_files(
        texts(spark, shuffled), str(path), tokenizer_file(), EOS_TOKEN_ID
    )
    return path


@pytest.fixture
def copied(written, tmp_path):
    return shutil.copytree(written, tmp_path / "copy")


def test_round_trip_is_ordered_across_part_files_after_relocation(spark, copied):
    assert len(list((copied / "data").iterdir())) > 1
    assert_round_trip(spark, copied, ROWS)


@pytest.mark.parametrize(
    ("name", "end", "word_by_word"),
    [("word_bpe_49k.json", EOS_TOKEN_ID, True), ("byte_bpe_50k.json", 2**16, False)],
)
def test_edge_case_rows_round_trip(spark, tmp_path, name, end, word_by_word):
    rows = [
        *edge_case_texts(),
        (1, long_text() if word_by_word else generate_text(1, 5000)),
    ]
    docs = with_conflicting_columns(texts(spark, rows), "content", "origin")
    path = tmp_path / "tokens"
    token_files.write_token_files(docs, str(path), tokenizer_file(name), end)
    assert token_files.Encoder(tokenizer_file(name), end).word_by_word == word_by_word
    assert_round_trip(spark, path, rows, name, end)


def test_document_is_a_single_frame_decodable_with_only_the_dictionary(spark, written):
    entry = spark.read.parquet(str(written / "index")).filter("doc_id = 75").first()
    frame = (written / entry.file).read_bytes()[
        entry.offset : entry.offset + entry.length
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (written / "dictionary.zdict").read_bytes()
    )
    ids = np.frombuffer(zstandard.ZstdDecompressor(dictionary).decompress(frame), "<u2")
    (row,) = token_files.read_token_files(
        spark, str(written), F.col("doc_id") == 75
    ).collect()
    assert ids.tolist() == np.frombuffer(row.ids, "<u4").tolist()
    assert dictionary.dict_id() != 0


def test_part_files_are_valid_zstandard_streams(spark, written):
    dictionary = zstandard.ZstdCompressionDict(
        (written / "dictionary.zdict").read_bytes()
    )
    compressed = b"".join(
        part.read_bytes() for part in sorted((written / "data").iterdir())
    )
    stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
        compressed, read_across_frames=True
    )
    rows = token_files.read_token_files(spark, str(written)).orderBy("start").collect()
    ids = np.frombuffer(stream.readall(), "<u2")
    assert ids.astype("<u4").tobytes() == b"".join(row.ids for row in rows)


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    fragments = [
        *map(chr, range(1, 256)),
        *"aeinst. " * 40,
        "'s",
        "<|endoftext|>",
        *"\u0301İΣ\u2028",
    ]
    random_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(3000)]
    serialized = token_files.Encoder(tokenizer_file(), EOS_TOKEN_ID).serialize(
        pa.array(random_texts)
    )
    assert [np.frombuffer(ids, "<u2").tolist() for ids in serialized] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in random_texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    chunks = [pa.array([text]) for _, text in ROWS[:60]]
    expected = list(
        map(token_files.Encoder(tokenizer_file(), EOS_TOKEN_ID).serialize, chunks)
    )
    monkeypatch.setattr(token_files, "_REMEMBERED_WORDS", 20)
    assert (
        list(map(token_files.Encoder(tokenizer_file(), EOS_TOKEN_ID).serialize, chunks))
        == expected
    )


def test_dictionary_improves_compression_of_short_documents(spark, written):
    rows = token_files.read_token_files(spark, str(written)).collect()
    serialized = (np.frombuffer(row.ids, "<u4").astype("<u2").tobytes() for row in rows)
    size_without_dictionary = sum(len(zstandard.compress(ids)) for ids in serialized)
    assert sum(row.compressed_bytes for row in rows) < 0.8 * size_without_dictionary


def test_ignores_orphan_file_from_failed_task_attempt(spark, copied):
    part = min((copied / "data").iterdir())
    part.with_name("part-0000000-lost.zst").write_bytes(part.read_bytes()[:100])
    assert_round_trip(spark, copied, ROWS)


def test_raises_on_corrupt_frame_or_mismatched_dictionary(spark, copied):
    # Simulate corruption by overwriting the end of a part file.
    part = min((copied / "data").iterdir())
    part.write_bytes(part.read_bytes()[:-2] + b"??")
    with pytest.raises(PythonException, match="checksum"):
        token_files.read_token_files(spark, str(copied)).collect()
    (copied / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        token_files.read_token_files(spark, str(copied))


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    path = tmp_path / "tokens"
    token_files.write_token_files(
        texts(spark, []), str(path), tokenizer_file(), EOS_TOKEN_ID
    )
    assert_round_trip(spark, path, [])
    assert json.loads((path / "manifest.json").read_text())["tokens"] == 0
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            texts(spark, ROWS), str(path), tokenizer_file(), EOS_TOKEN_ID
        )
