"""Store token ids in compressed binary files with random access to individual documents.

Each document is a separate zstandard frame. Short frames compress poorly on their own, so all
frames share one dictionary, trained on the serialized ids of a sample of documents::

    dictionary.zdict   the shared dictionary
    data/part-*.zst    a skippable frame with the dictionary's SHA-256, then a frame per document
    index/*.parquet    doc_id, part, file, offset, length, first_token and n_tokens of each frame
    manifest.json      the dictionary's SHA-256, the token id dtype and each part's token offset

Frames are sorted by ascending `doc_id` across parts, and `zstd -d -D dictionary.zdict` decompresses
a part. Each task attempt writes a uniquely named file and only indexed files are read, so a lost
executor leaves at worst an orphaned file. The manifest is written last.
"""

import hashlib
import json
import math
import os
import re
import struct
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import cached_property, partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cliptally.llm.sampling import collect_examples, downsample
from cliptally.llm.text import chunk_bounds, map_texts, matches, split_words
from cliptally.schemas import LONG, TEXT, build_schema
from cliptally.sources.filesystem import Folder
from cliptally.sources.tables import read_parquet, write_table

INDEX = build_schema(
    doc_id=LONG,
    part=LONG,
    file=TEXT,
    offset=LONG,
    length=LONG,
    first_token=LONG,
    n_tokens=LONG,
)
TEXT_BYTES_PER_PART = 2**26
DICTIONARY_BYTES = 2**16
MAX_SAMPLES = 1_000

# A dictionary only helps at the start of a frame, so training samples are truncated to this size.
_SAMPLE_BYTES = 2**13
_ENCODED_WORDS = pa.schema({"word": pa.string(), "ids": pa.binary()})
_REMEMBERED_WORDS = 2**20
_TEXTS_PER_CALL = 32
_WORDS_PER_LINE = 32
# Latin letters followed by any punctuation that is not part of a contraction or a special token.
_PLAIN_WORD = r'^[A-Za-zÀ-ÖØ-öø-ÿ]+[!"#$%&()*+,./:;?-]*$'
_BYTES_PER_READ = 2**21
_SKIPPABLE_FRAME = 0x184D2A50
# Used to detect whether a tokenizer is sensitive to the type or amount of whitespace between words.
_SPACING_PROBE = " It's  3.5 km,\tor 12 000\r\nsteps\x0b(e ́té)\x0c- - of the\n\nway "


class Encoder:
    """Encodes texts as token ids followed by an end id, serialized as little-endian integers.

    If the tokenizer ignores whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once per task and cached, which is several times faster.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(self._definition)
        vocabulary = tokenizer.get_vocab()
        self.id_type = "<u2" if max(end_id, *vocabulary.values()) < 2**16 else "<u4"
        self._end = np.array([end_id], self.id_type).tobytes()
        probe_ids, *ids_by_word = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        self.word_by_word = probe_ids == [
            token_id for ids in ids_by_word for token_id in ids
        ]
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._word_end_ids = [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
        self._remembered = _ENCODED_WORDS.empty_table()

    def serialize(self, texts: pa.Array) -> list[bytes]:
        encoded = (
            self._from_words(texts)
            if self.word_by_word
            else self._encode(texts.to_pylist())
        )
        return [ids + self._end for ids in encoded]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _load_tokenizer(self._definition)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, self.id_type).tobytes()

    def _encode_plain(self, words: list[str]) -> Iterator[bytes]:
        """Encode plain words joined into lines, halving the cost, then split the ids by word.

        Each word has one end-of-word token, plus a second if it has trailing punctuation. Falls
        back to encoding words individually if the tokenizer emits none or an unexpected number.
        """
        if not words or not self._word_end_ids:
            return self._encode(words)
        line_starts = range(0, len(words), _WORDS_PER_LINE)
        lines = [
            " ".join(words[start : start + _WORDS_PER_LINE]) for start in line_starts
        ]
        serialized = b"".join(self._encode(lines))
        ids = np.frombuffer(serialized, self.id_type)
        end_offsets = (
            np.flatnonzero(np.isin(ids, self._word_end_ids)) + 1
        ) * ids.itemsize
        cumulative_ends = np.cumsum([1 if word[-1].isalpha() else 2 for word in words])
        if len(end_offsets) != cumulative_ends[-1]:
            return self._encode(words)
        bounds = [0, *end_offsets[cumulative_ends - 1].tolist()]
        return (serialized[start:end] for start, end in pairwise(bounds))

    def _from_words(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts)
        hits = self._remembered.filter(
            pc.is_in(self._remembered["word"], words.vocabulary)
        )
        misses = words.vocabulary.filter(
            pc.invert(pc.is_in(words.vocabulary, hits["word"]))
        )
        is_plain = matches(misses, _PLAIN_WORD)
        misses = misses.to_numpy(zero_copy_only=False)
        plain_words = misses[is_plain].tolist()
        other_words = misses[~is_plain].tolist()
        new_ids = [*self._encode_plain(plain_words), *self._encode(other_words)]
        new_entries = pa.table(
            [plain_words + other_words, new_ids], schema=_ENCODED_WORDS
        )
        retained = (
            hits if len(self._remembered) > _REMEMBERED_WORDS else self._remembered
        )
        self._remembered = pa.concat_tables([retained, new_entries])

        lookup = pa.concat_tables([hits, new_entries])
        indices = pc.index_in(words.vocabulary, lookup["word"]).take(words.ids)
        ids = lookup["ids"].combine_chunks().take(indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.bounds, ids), b""
        ).to_pylist()


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    text_bytes_per_part: int = TEXT_BYTES_PER_PART,
    max_samples: int = MAX_SAMPLES,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the files to a new `location`.

    `tokenizer_file` is a local file in the `tokenizers` format. No special tokens are added, and
    truncation and padding are disabled. A null or empty text produces only the end id. Null
    document ids sort last, ties are broken by a hash of the text, and duplicate rows are preserved.
    Other columns are ignored, and empty input produces a valid, empty dataset.

    The dictionary is trained on at most `max_samples` documents. The texts are shuffled once, to
    range-partition them by id, and encoded once. `location` may be on any filesystem that PyArrow
    can write to.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if folder.exists():
        raise FileExistsError(f"{location} already exists")
    encoder = Encoder(tokenizer_file, end_id)
    text = F.make_valid_utf8(F.ifnull("text", F.lit("")))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    dictionary = _train_dictionary(texts, encoder, max_samples)
    folder.make("data")
    with _get_filesystem(folder.uri()).open_output_stream("dictionary.zdict") as output:
        output.write(dictionary)

    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(
        math.ceil(n_bytes / text_bytes_per_part), spark.sparkContext.defaultParallelism
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.col("content")]
    # Rows with equal sort keys are interchangeable, so spread them over parts by source partition.
    sorted_texts = (
        texts.withColumns(
            {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(n_parts, *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    frames = sorted_texts.mapInArrow(
        partial(_write_part, folder.uri(), encoder, dictionary), INDEX
    )
    index = write_table(frames, folder.path("index"))

    tokens_by_part = dict(index.groupBy("part").agg(F.sum("n_tokens")).collect())
    token_counts = (
        tokens_by_part.get(part, 0) for part in range(max(tokens_by_part, default=0))
    )
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_type": encoder.id_type,
        "end_id": end_id,
        "tokens": sum(tokens_by_part.values()),
        "tokens_before_part": list(accumulate(token_counts, initial=0)),
    }
    folder.publish_text("manifest.json", json.dumps(manifest))


def read_token_files(
    spark: SparkSession, location: str, where: Column | None = None
) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids, compressed_bytes) per document from the token files.

    `start` is the document's global token offset, and `ids` holds its token ids as little-endian
    unsigned 32-bit integers. `where` is a predicate on the index, for example on `doc_id`; only
    matching frames are fetched. A dictionary mismatch or a corrupt frame fails the job.
    """
    folder = Folder(spark, location)
    manifest = json.loads(folder.read_text("manifest.json"))
    with _get_filesystem(folder.uri()).open_input_stream("dictionary.zdict") as stream:
        dictionary = stream.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {location} is not the one that its manifest names"
        )
    index = read_parquet(spark, INDEX, folder.path("index"))
    return (index if where is None else index.filter(where)).mapInArrow(
        partial(_read_frames, folder.uri(), manifest, dictionary),
        "doc_id long, start long, n_tokens long, ids binary, compressed_bytes long",
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _get_filesystem(uri: str) -> fs.FileSystem:
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return fs.SubTreeFileSystem(path, filesystem)


def _build_header(dictionary: bytes) -> bytes:
    digest = hashlib.sha256(dictionary).digest()
    return struct.pack("<II", _SKIPPABLE_FRAME, len(digest)) + digest


def _train_dictionary(texts: DataFrame, encoder: Encoder, max_samples: int) -> bytes:
    def encode_prefixes(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [ids[:_SAMPLE_BYTES] for ids in encoder.serialize(chunk)], pa.binary()
        )

    sampled_texts = (
        downsample(texts, "text", max_samples, seed=0).select("text").distinct()
    )
    serialized = sampled_texts.select(
        map_texts(encode_prefixes, "text", "binary").alias("ids")
    )
    samples = collect_examples(serialized, max_samples)["ids"].to_pylist()
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # With too little training data, the raw samples make the best dictionary.
        return b"".join(samples)[:DICTIONARY_BYTES]


def _write_part(
    uri: str, encoder: Encoder, dictionary: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    path = f"data/part-{partition_id:07d}-{uuid.uuid4().hex}.zst"
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    output, token_offset = None, 0
    with ExitStack() as open_files:
        for batch in batches:
            if output is None:
                stream = _get_filesystem(uri).open_output_stream(path, compression=None)
                output = open_files.enter_context(stream)
                output.write(_build_header(dictionary))
            for start, end in chunk_bounds(batch["text"]):
                serialized = encoder.serialize(batch["text"][start:end])
                frames = [compressor.compress(ids) for ids in serialized]
                lengths = np.fromiter(map(len, frames), np.int64)
                token_counts = np.fromiter(map(len, serialized), np.int64)
                token_counts //= np.dtype(encoder.id_type).itemsize
                entries = {
                    "doc_id": batch["doc_id"][start:end],
                    "part": np.full(len(frames), partition_id),
                    "file": pa.repeat(path, len(frames)),
                    "offset": output.tell() + np.cumsum(lengths) - lengths,
                    "length": lengths,
                    "first_token": token_offset
                    + np.cumsum(token_counts)
                    - token_counts,
                    "n_tokens": token_counts,
                }
                output.write(b"".join(frames))
                token_offset += token_counts.sum()
                yield pa.record_batch(entries)


def _read_frames(
    uri: str, manifest: dict, dictionary: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem = _get_filesystem(uri)
    header = _build_header(dictionary)
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    for group in (
        group for batch in batches for group in _group_adjacent_frames(batch)
    ):
        head = group.slice(0, 1).to_pylist()[0]
        bounds = list(accumulate(group["length"].to_pylist(), initial=0))
        with filesystem.open_input_file(head["file"]) as part_file:
            if part_file.read(len(header)) != header:
                raise ValueError(f"{head['file']} was written with another dictionary")
            frames = part_file.read_at(bounds[-1], head["offset"])
        serialized = (
            decompressor.decompress(frames[start:end])
            for start, end in pairwise(bounds)
        )
        id_arrays = [
            np.frombuffer(ids, manifest["id_type"]).astype("<u4") for ids in serialized
        ]
        columns = {
            "doc_id": group["doc_id"],
            "start": group["first_token"].to_numpy()
            + manifest["tokens_before_part"][head["part"]],
            "n_tokens": np.fromiter(map(len, id_arrays), np.int64),
            "ids": pa.array([ids.tobytes() for ids in id_arrays], pa.binary()),
            "compressed_bytes": group["length"],
        }
        yield pa.record_batch(columns)


def _group_adjacent_frames(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield groups of index entries whose frames can be fetched in one moderately sized read."""
    part, offset, length = (
        entries[name].to_numpy() for name in ("part", "offset", "length")
    )
    is_contiguous = (np.diff(part) == 0) & (np.diff(offset) == length[:-1])
    split_points = (
        np.flatnonzero(~is_contiguous | (np.diff(offset // _BYTES_PER_READ) != 0)) + 1
    )
    for start, end in pairwise([0, *split_points.tolist(), len(entries)]):
        if start < end:
            yield entries[start:end]
