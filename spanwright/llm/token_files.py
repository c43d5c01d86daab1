"""Token ids of a corpus in ORC files, in document order.

Each row holds a document's id and its token ids with an end id.  ORC stores
integers run-length encoded in stripes that tasks read independently; row
indexes and Bloom filters on the document id let a lookup skip stripes and row
groups.  Files follow each other in ascending document id, so the ids of all
files in order are the token stream a trainer reads.

Texts are encoded with the ``tokenizers`` library, each distinct word of a batch
once: texts are cut only where the tokenizer itself never joins, as before the
white space between two words.  A null text counts as empty and holds the end id
alone.  Documents without an id come first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spanwright.llm.words import of_size
from spanwright.session import checkpoint_dir, scratch_path

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id", "orc.create.index": "true",
    "orc.row.index.stride": "1000", "orc.stripe.size": str(32 << 20), "compression": "zstd",
}
# Text bytes encoded together: more find more repeated words, fewer need less memory.
BATCH_BYTES = 16 << 20
# Bytes of distinct words in one call of the tokenizer, which needs more time and memory on longer texts.
_JOINED = 400

_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SIGN = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_PLAIN = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
# Bytes that never begin a white-space character.
_NO_WHITE = ~_WHITE
_NO_WHITE[[0xC2, 0xE1, 0xE2, 0xE3]] = False
# The last two bytes of white-space characters beyond ASCII.
_WIDE_WHITE = np.zeros((256, 256), bool)
for _c in range(128, 1 << 16):
    if chr(_c).isspace():
        _WIDE_WHITE[tuple(chr(_c).encode()[-2:])] = True


def word_starts(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of UTF-8 text at which a byte-level tokenizer always starts a new piece.

    These are the first white space after other characters, and a sign after an
    ASCII letter or digit.
    """
    starts = np.zeros(len(data), bool)
    white = _WHITE[data]
    starts[1:] = white[1:] & ~white[:-1] | _SIGN[data[1:]] & _PLAIN[data[:-1]]
    wide = np.flatnonzero(starts[1:] & (data[:-1] >= 128))
    starts[wide + 1] = ~_WIDE_WHITE[data[wide - 1], data[wide]]
    return starts


class ByteEncoder:
    """Encodes texts with a byte-level ``tokenizers`` file, each distinct word of a batch once."""

    def __init__(self, file: str) -> None:
        self.library = Tokenizer.from_str(file)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        vocabulary = self.library.get_vocab()
        self.opening = np.zeros(max(vocabulary.values()) + 1, bool)
        # The byte-level alphabet writes a space and a line feed as these letters.
        self.opening[[i for token, i in vocabulary.items() if token.startswith(("\u0120", "\u010a"))]] = True

    def _whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed 32-bit little-endian integers."""
        return self.encode_all(pa.array([text], pa.string())).values.to_numpy().astype("<u4").tobytes()

    def encode_all(self, texts: pa.StringArray, end: tuple[int, ...] = ()) -> pa.ListArray:
        """Ids of every text, followed by those in ``end``; a null text counts as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        _, offsets, content = texts.buffers()
        at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(content or b"", np.uint8)[at[0]:at[-1]]
        at = at - at[0]
        starts = word_starts(data)
        for special in self.special:
            # Such a token is found before words are, so its text stays whole.
            for i in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)):
                starts[at[i]:at[i + 1]] = False
        starts[at[:-1][np.diff(at) > 0]] = True
        begins = np.append(np.flatnonzero(starts), len(data)).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(), len(begins) - 1, [None, pa.py_buffer(begins), pa.py_buffer(data)]).dictionary_encode()
        ids, lengths = self._distinct(words.dictionary)
        # The end of a text is one more word.
        bounds = np.searchsorted(begins, at)
        codes = np.insert(words.indices.to_numpy(), bounds[1:], len(lengths))
        found = pa.ListArray.from_arrays(
            np.cumsum([0, *lengths, len(end)], dtype=np.int32), np.append(ids, np.array(end, np.int32))
        ).take(pa.array(codes))
        return pa.ListArray.from_arrays(
            found.offsets.take(pa.array(bounds + np.arange(len(bounds)))), found.values)

    def _distinct(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has.

        Words that begin with a single space or line feed are encoded in one text
        with the words before them: their first token shows where they begin.
        """
        if not len(words):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        at = np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)
        second = np.where(np.diff(at) > 1, data[np.minimum(at[:-1] + 1, len(data) - 1)], 32)
        follows = np.isin(data[at[:-1]], [10, 32]) & _NO_WHITE[second]
        follows[np.diff(at[:-1] // _JOINED, prepend=-1) > 0] = False
        for special in self.special:
            alone = pc.match_substring(words, special).to_numpy(zero_copy_only=False)
            follows[alone] = False
            follows[1:][alone[:-1]] = False
        group = np.append(np.flatnonzero(~follows), len(words))
        # One by one: the tokenizer's results are many times larger than the ids.
        parts = [np.array(self.library.encode_batch_fast(
            [str(data[i:j], "utf-8")], add_special_tokens=False)[0].ids, np.int32)
            for i, j in zip(at[group], at[group[1:]])]
        ids, held = np.concatenate(parts), np.array([len(p) for p in parts])
        start = np.cumsum(held) - held
        first = self.opening[ids]
        first[start[held > 0]] = True
        seen = np.append(0, np.cumsum(first))
        clear = seen[start + held] - seen[start] == np.diff(group)
        begins = np.empty(len(words), np.int64)
        begins[np.repeat(clear, np.diff(group))] = np.flatnonzero(first & np.repeat(clear, held))
        for g in np.flatnonzero(~clear):
            # White space inside a word looks like the beginning of another one.
            before = [len(self._whole(w.decode())) // 4 for w in words[group[g]:group[g + 1] - 1].to_pylist()]
            begins[group[g]:group[g + 1]] = start[g] + np.cumsum([0, *before])
        return ids, np.diff(begins, append=len(ids))


@lru_cache(maxsize=2)
def encoder(file: str) -> ByteEncoder:
    """One encoder per file and Python process."""
    return ByteEncoder(file)


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write ``doc_id`` and ``ids`` of every document to ORC files in ascending id order."""
    with open(tokenizer_path, encoding="utf-8") as f:
        file = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on every core; threads of the tokenizer's own would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        make = encoder(file).encode_all
        for batch in batches:
            for part in of_size(batch, "text", BATCH_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), make(part.column("text"), (end_id,))], ["doc_id", "ids"])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = documents.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(run, f"doc_id {kind}, ids array<int>").write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` in the token stream, ``n_tokens`` and ``ids_crc32``."""
    checkpoint_dir(spark)
    stored = spark.read.orc(path).select("doc_id", "ids", F.input_file_name().alias("file"))
    kind = stored.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            at = np.asarray(ids.offsets)
            values = memoryview(np.ascontiguousarray(np.asarray(ids.values), "<u4")).cast("B")
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "file": batch.column("file"),
                "n_tokens": pa.array(np.diff(at).astype(np.int64)),
                "ids_crc32": pa.array([zlib.crc32(values[4 * a:4 * b]) for a, b in zip(at, at[1:])],
                                      pa.int64())})

    # Small numbers per document from here on; files follow each other by their first id.
    counted = stored.mapInArrow(
        run, f"doc_id {kind}, file string, n_tokens long, ids_crc32 long").checkpoint()
    files = counted.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("held"))
    before = files.select("file", (F.sum("held").over(Window.orderBy("first")) - F.col("held")).alias("before"))
    inside = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return counted.withColumn("upto", F.sum("n_tokens").over(inside)).join(before, "file").select(
        "doc_id", (F.col("before") + F.col("upto") - F.col("n_tokens")).alias("start"),
        "n_tokens", "ids_crc32")


def token_stream_report(spark: SparkSession, location: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the corpus as token files and report each document as read back from them."""
    path = scratch_path(spark, "token-files")
    write_tokens(spark.read.parquet(f"{location}/documents.parquet"), path,
                 tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path)
