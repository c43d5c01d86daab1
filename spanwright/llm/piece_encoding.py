"""SentencePiece (merge type) encoding by backtracking, and decoding.

A text's merge encoding is the only token sequence whose neighbours are all
compatible: merging the joined text of two neighbours anew gives the same two
tokens.  The encoder therefore walks a word left to right, takes the longest
vocabulary piece an Aho-Corasick automaton found at each position, checks it
against the token before it, tries shorter pieces when they do not fit, and
steps back when none does.  A bit field marks positions from which no encoding
exists, so none is tried twice and the work stays linear in the word.

Pieces never span the gap before a space nor contain a line feed, so texts are
encoded word by word and repeated words are looked up.  Characters outside the
vocabulary become byte pieces.  Results equal the ``sentencepiece`` library's
``encode`` without begin and end ids, for models that leave the text as it is
apart from its spaces (``identity`` normalisation with a leading space).

A null text counts as empty and has no ids.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from string import punctuation

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from spanwright.llm.words import Memo, cut, int_lists, with_results

SPACE = "▁"
# Texts encoded or decoded together, and words and pairs remembered: both bound a task's memory.
TEXTS_AT_ONCE = 1000
REMEMBERED = 200_000
# Words with the spaces before them; line feeds stand alone.
SEGMENTS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

# The library decodes every byte that is not valid UTF-8 to one replacement character.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceEncoder:
    """Encodes and decodes with the pieces and scores of one model file."""

    def __init__(self, model: bytes) -> None:
        library = SentencePieceProcessor(model_proto=model)
        if library.encode("ａ  b", out_type=str)[0][:1] != SPACE or not library.is_byte(
                library.piece_to_id("<0x0A>")):
            raise ValueError("the model needs a leading space and byte pieces")
        self.text: list[str] = []
        self.size: list[int] = []
        self.score: dict[str, tuple[float, int]] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        automaton = ahocorasick.Automaton()
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            self.text.append(piece)
            self.size.append(len(piece))
            if library.is_byte(i):
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i):
                self.bytes_of.append(b"")
            elif library.is_unknown(i):
                self.bytes_of.append(" ⁇ ".encode())
            else:
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
                self.score[piece] = (library.get_score(i), i)
                automaton.add_word(piece, (i, len(piece) - 1))
        # Per piece, the next shorter piece it starts with; -1 for none.
        self.shorter = [next((self.score[start][1] for n in range(len(piece) - 1, 0, -1)
                              if (start := piece[:n]) in self.score), -1) for piece in self.text]
        automaton.make_automaton()
        self.automaton = automaton
        self.letters = {p for p in self.score if len(p) == 1}
        # Neighbouring characters inside a piece; no token spans the gap between any others.
        self.joined = {piece[i:i + 2] for piece in self.score for i in range(len(piece) - 1)}
        self.compatible = Memo(self._compatible, REMEMBERED)
        self.words = Memo(self._encode_segment, REMEMBERED)

    def merged(self, text: str) -> list[str]:
        """The merge encoding by definition: join the best-scored pair, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.score[p][0], k) for k in range(len(parts) - 1)
                     if (p := parts[k] + parts[k + 1]) in self.score]
            if not pairs:
                break
            k = min(pairs)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _compatible(self, pair: tuple[int, int]) -> bool:
        left, right = self.text[pair[0]], self.text[pair[1]]
        if left + right in self.score:
            return False  # merging would go on
        return self.merged(left + right) == [left, right]

    def _encode_known(self, text: str) -> list[int]:
        """Token ids of a text whose characters are all in the vocabulary."""
        longest = [-1] * len(text)
        for end, (piece, before) in self.automaton.iter(text):
            longest[end - before] = piece  # by ascending end: the longest comes last
        sizes, shorter, compatible = self.size, self.shorter, self.compatible
        tokens: list[int] = []
        failed = at = 0
        piece = longest[0]
        while True:
            after = at + sizes[piece]
            if not failed >> after & 1 and (not tokens or compatible[tokens[-1], piece]):
                tokens.append(piece)
                if after == len(text):
                    return tokens
                at, piece = after, longest[after]
                continue
            piece = shorter[piece]
            while piece < 0:
                failed |= 1 << at
                last = tokens.pop()
                at -= sizes[last]
                piece = shorter[last]

    def _encode_segment(self, segment: str) -> bytes:
        word = segment.rstrip(punctuation)
        if word and word != segment and segment[len(word) - 1:len(word) + 1] not in self.joined:
            return self.words[word] + self.words[segment[len(word):]]
        if self.letters.issuperset(segment):
            return array("i", self._encode_known(segment)).tobytes()
        ids: list[int] = []
        for known, group in groupby(segment, self.letters.__contains__):
            part = "".join(group)
            ids += self._encode_known(part) if known else [self.byte_ids[b] for b in part.encode()]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed 32-bit little-endian integers."""
        if not text:
            return b""
        return b"".join(map(self.words.__getitem__,
                            SEGMENTS.findall(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space that encoding puts first."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "each_byte")
        return text[1:] if len(ids) and self.text[ids[0]].startswith(SPACE) else text


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder per model and Python process, so that tasks share its lookups."""
    return PieceEncoder(model)


def encode(documents: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``documents`` with the ids of every whole text in a further column, ``ids``."""
    with open(model_path, "rb") as f:
        model = f.read()

    def make():
        known = encoder(model).encode
        return lambda texts: [int_lists(map(known, texts))]

    return with_results(documents, text, "ids array<int>", make, TEXTS_AT_ONCE)


def decode(encoded: DataFrame, model_path: str, ids: str = "ids",
           text: str = "decoded") -> DataFrame:
    """``encoded`` with the decoded text of its id lists in a further column."""
    with open(model_path, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = encoder(model).decode
        for batch in cut(batches, TEXTS_AT_ONCE):
            texts = [make(i.values.to_pylist()) for i in batch.column(ids)]
            yield batch.append_column(text, pa.array(texts, pa.string()))

    schema = T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())])
    return encoded.mapInArrow(run, schema)


def encode_and_decode(documents: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``documents`` with the ids of every whole text, ``ids``, and the text they decode to, ``decoded``."""
    with open(model_path, "rb") as f:
        model = f.read()

    def make():
        known = encoder(model)

        def results(texts: list[str]) -> list[pa.Array]:
            ids = [known.encode(t) for t in texts]
            back = [known.decode(memoryview(i).cast("i").tolist()) for i in ids]
            return [int_lists(ids), pa.array(back, pa.string())]

        return results

    return with_results(documents, text, "ids array<int>, decoded string", make, TEXTS_AT_ONCE)


def round_trip_report(spark: SparkSession, location: str, model_path: str | None = None) -> DataFrame:
    """Digests of each document's ids and of the text they decode to."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(documents, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
