"""Token ids in as few bits as the vocabulary needs, in blocks that numpy unpacks at once.

A packed corpus is a table of blocks.  A block holds whole documents: their ids
packed back to back, each in the same number of bits, so id j of a block starts at
bit ``j * bits``.  Every block says which documents it holds, how many ids each has
and where it starts within its part; the parts, in order, make up the corpus in
ascending doc_id order.  A reader can therefore reach any id without decoding what
stands before it.
"""

from __future__ import annotations

import json
import math
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pushtrail.llm.common import small_batches

#: A block is closed once it has so many ids; a longer document makes a longer block.
BLOCK_IDS = 65_536
#: Ids packed or unpacked in one numpy step; a multiple of 8, so that a step ends on a whole byte.
STEP_IDS = 65_536
#: Text pieces whose ids a worker remembers.
REMEMBERED_PIECES = 800_000
#: Pieces that the tokenizer gets as one text.
STEP_PIECES = 1_000
#: Characters of text cut into pieces at a time, over as many documents as that takes.
STEP_CHARACTERS = 4_000_000

#: How byte-level vocabularies write a space.
SPACE_BYTE = "\u0120"
SPACE_AFTER_SPACE = re.compile(r"\s ")
#: Letters are never joined with an ASCII character after them that is none.
LETTERS_AND_REST = r"^(?P<letters>[A-Za-z]+)(?P<rest>[\x00-@\[-`{-\x7f](?s:.*))$"

BLOCKS = "part int, block int, first long, doc_ids array<long>, lengths array<long>, bits int, ids binary"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids, each below ``2 ** bits``, most significant bit first; the last byte is filled with zeros."""
    shifts = np.arange(bits - 1, -1, -1, dtype=np.uint32)
    steps = (ids[i : i + STEP_IDS].astype(np.uint32) for i in range(0, len(ids), STEP_IDS))
    return b"".join(np.packbits((step[:, None] >> shifts & 1).astype(np.uint8)).tobytes() for step in steps)


def unpack_ids(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from id ``start`` on, as unsigned 32-bit integers; reads no byte before them."""
    data, out = np.frombuffer(packed, np.uint8), np.empty(count, np.uint32)
    weights = (1 << np.arange(bits - 1, -1, -1, dtype=np.uint64)).astype(np.uint32)
    for done in range(0, count, STEP_IDS):
        n, first = min(STEP_IDS, count - done), (start + done) * bits
        flat = np.unpackbits(data[first // 8 : -(-(first + n * bits) // 8)])[first % 8 : first % 8 + n * bits]
        out[done : done + n] = flat.reshape(n, bits) @ weights
    return out


class PieceEncoder:
    """A tokenizer that encodes each piece of text once, however often it occurs.

    A byte-level tokenizer with its usual split pattern never joins characters across
    the start of a white-space run, so a text may be cut before a space that follows
    another character and its pieces encoded apart.  It never joins a letter with
    punctuation after it either, so a word is the same piece before a comma or a stop.  Texts in which white space
    precedes a space, or in which a special token's string occurs, are encoded whole,
    and so is every text with any other tokenizer.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        made = json.loads(tokenizer_json)
        split = made.get("pre_tokenizer") or {}
        vocabulary = self.tokenizer.get_vocab()
        self.cuts = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
            and not made.get("normalizer") and SPACE_BYTE in vocabulary and not any(" " in s for s in self.special)
        )
        #: Whether an id stands for bytes that begin with a space.
        self.after_space = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(SPACE_BYTE)]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), STEP_PIECES):
            for encoded in self.tokenizer.encode_batch_fast(texts[start : start + STEP_PIECES], add_special_tokens=False):
                yield array("I", encoded.ids).tobytes()

    def _encode_joined(self, pieces: list[str]) -> Iterator[bytes]:
        """The ids of pieces that begin with a space and do not end in white space: many make one text, cut again at the spaces."""
        for start in range(0, len(pieces), STEP_PIECES):
            joined = b"".join(self._encode(["".join(pieces[start : start + STEP_PIECES])]))
            begins = (np.flatnonzero(self.after_space[np.frombuffer(joined, "<u4")]) * 4).tolist()
            for begin, end in zip(begins, [*begins[1:], len(joined)], strict=True):
                yield joined[begin:end]

    def _whole(self, text: str) -> bool:
        return not self.cuts or SPACE_AFTER_SPACE.search(text) is not None or any(s in text for s in self.special)

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces, which are remembered."""
        new = [piece for piece in pieces if piece not in self.known]
        joined = [piece for piece in new if piece[:1] == " " and not piece[-1].isspace()]
        self.known.update(zip(joined, self._encode_joined(joined), strict=True))
        single = [piece for piece in new if piece not in self.known] if len(joined) < len(new) else []
        self.known.update(zip(single, self._encode(single), strict=True))
        found = [self.known[piece] for piece in pieces]
        if len(self.known) > REMEMBERED_PIECES:
            # The pieces just met are the likeliest to come again.
            self.known = dict(zip(pieces, found, strict=True))
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not texts:
            return []
        whole = [i for i, text in enumerate(texts) if self._whole(text)]
        apart = dict(zip(whole, self._encode([texts[i] for i in whole]), strict=True))
        words = pc.split_pattern(pa.array(["" if i in apart else text for i, text in enumerate(texts)], pa.large_string()), " ")
        starts, distinct = words.offsets.to_numpy(), words.values.dictionary_encode()
        parts = pc.extract_regex(distinct.dictionary, LETTERS_AND_REST)
        letters = pc.coalesce(pc.struct_field(parts, "letters"), distinct.dictionary).dictionary_encode()
        rests = pc.fill_null(pc.struct_field(parts, "rest"), "").dictionary_encode()
        # All words but the first of a text follow a space, which belongs to their piece.
        firsts = words.values.take(pa.array(starts[:-1])).dictionary_encode()
        pieces = self._ids([*(" " + word for word in _strings(letters)), *_strings(rests), *_strings(firsts), ""])
        first_rest, nothing = len(letters.dictionary), len(pieces) - 1
        codes = np.stack([letters.indices.to_numpy(), rests.indices.to_numpy() + first_rest], axis=1)[distinct.indices.to_numpy()]
        codes[starts[:-1], 0] = firsts.indices.to_numpy() + first_rest + len(rests.dictionary)
        codes[starts[:-1], 1] = nothing
        codes, starts = codes.ravel(), starts * 2
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        ids, begins = np.frombuffer(b"".join(pieces), "<u4"), np.cumsum(lengths) - lengths
        counts = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(begins[codes] - ends[:-1], counts) + np.arange(ends[-1])
        encoded = np.split(ids[places], ends[starts[1:-1]])
        return [np.frombuffer(apart[i], "<u4") if i in apart else found for i, found in enumerate(encoded)]


def _strings(encoded: pa.DictionaryArray) -> list[str]:
    return encoded.dictionary.to_numpy(zero_copy_only=False).tolist()


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """The ids and texts of (doc_id, text) rows, some documents at a time."""
    doc_ids, texts, waiting = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            doc_ids.append(doc_id)
            texts.append(text.as_py() or "")
            waiting += len(texts[-1])
            if waiting >= STEP_CHARACTERS:
                yield doc_ids, texts
                doc_ids, texts, waiting = [], [], 0
    yield doc_ids, texts


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json)


def write_packed(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Encode every document and write the packed corpus to ``path``.

    ``tokenizer_json`` is the content of a tokenizer file, so that workers need no
    copy of it.  Each document ends with ``end_id``.  Documents are range-partitioned
    by doc_id, ties in the order of their texts; null ids come first.  Null and empty
    texts, and texts without a token, consist of the end id alone.
    """
    header = json.loads(tokenizer_json)
    top = max([*header["model"]["vocab"].values(), *[t["id"] for t in header.get("added_tokens", [])], end_id])
    bits = max(1, math.ceil(math.log2(top + 1)))
    end = np.array([end_id], "<u4")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_json), TaskContext.get().partitionId()
        first = block = size = 0
        doc_ids, lengths, parts = [], [], []

        def closed() -> pa.RecordBatch:
            packed = pack_ids(np.concatenate(parts), bits)
            row = [part, block, first, doc_ids, lengths, bits, packed]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        names = ["part", "block", "first", "doc_ids", "lengths", "bits", "ids"]
        longs = pa.list_(pa.int64())
        types = [pa.int32(), pa.int32(), pa.int64(), longs, longs, pa.int32(), pa.binary()]
        for step_ids, texts in _steps(batches):
            for doc_id, ids in zip(step_ids, encoder.encode(texts), strict=True):
                doc_ids.append(doc_id)
                lengths.append(len(ids) + 1)
                parts += [ids, end]
                size += len(ids) + 1
                if size >= BLOCK_IDS:
                    yield closed()
                    first, block, size = first + size, block + 1, 0
                    doc_ids, lengths, parts = [], [], []
        if doc_ids:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    with small_batches(docs.sparkSession):
        ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_packed(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Unpack a packed corpus: (doc_id, start, n_tokens, ids_crc32, ids).

    ``start`` is the number of ids of all documents before it, ``ids_crc32`` the unsigned
    CRC-32 of its ids as little-endian unsigned 32-bit integers.  Without
    ``with_ids`` the ids are read and checked but not handed on.
    """
    stored = spark.read.schema(BLOCKS).parquet(path)
    ends = stored.groupBy("part").agg(F.max(F.col("first") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote the corpus.
    offsets = F.broadcast(ends.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    blocks = stored.join(offsets, "part").select(
        (F.col("before") + F.col("first")).alias("start"), "doc_ids", "lengths", "bits", "ids"
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, bits, packed = (batch.column(c)[row].as_py() for c in range(5))
                ids = unpack_ids(packed, bits, 0, sum(lengths)).astype("<u4")
                ends = np.cumsum([0, *lengths])
                each = [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)]
                columns = [
                    pa.array(doc_ids, pa.int64()), pa.array(start + ends[:-1], pa.int64()), pa.array(lengths, pa.int64()),
                    pa.array([zlib.crc32(x.tobytes()) for x in each], pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return blocks.mapInArrow(documents, schema)
