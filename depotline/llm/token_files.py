"""Token files: documents as coded token ids, in document order, readable block by block.

A token file set is a Parquet folder, so any storage that Spark can reach holds it. Each row is a
bunch of consecutive documents: their ids and token counts, the coded blocks (see ``id_coding``) and
a checksum of every block's ids. ``part`` and ``place`` give the rows' order, which is that of the
document ids, NULL first. Rows that share an id follow each other. NULL and empty texts hold the end
id only. Blocks are reset and checked on their own, so a damaged one is noticed and harms no other.
"""

from __future__ import annotations

import ctypes
import json
import os
import re
import string
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ..session import checkpoint_dir
from .arrays import Words, pieces
from .columns import WHITE_SPACE, read_documents
from .id_coding import BLOCK, LANES, decode, encode

END = 2
FILE = "part int, place int, doc_ids array<long>, n_tokens array<long>, n_ids long, blocks array<binary>, checksums array<long>"
#: White space outside ASCII, which a tokenizer may join with the spaces around it.
WIDE_SPACE = "\x1c\x1d\x1e\x1f\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))
SPACES = WHITE_SPACE.encode()
#: A space and Latin letters in UTF-8, up to U+024F: one piece for a tokenizer that splits as GPT-2's does.
LETTERS = re.compile(rb" (?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc8][\x80-\xbf]|\xc9[\x80-\x8f])+")
LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
#: Words in one worker's list before it starts a new one; the list before that is kept, too.
REMEMBERED = 100_000
#: New words that are encoded as one text, and bytes of text taken at once; a reused worker keeps the memory for them.
TOGETHER, PIECE = 10_000, 1 << 20


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word only once.

    Such a tokenizer splits at white space before it merges, so a text's ids are those of its words,
    each taken with the white space before it. Texts with white space outside ASCII are encoded whole.
    If it splits as GPT-2's does, marks after a letter are taken apart as well, and words of letters
    need no search for places to split.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Each token of such a tokenizer stands for as many bytes as its name has characters.
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        rules = json.loads(tokenizer_json)
        split, model, added = rules["pre_tokenizer"] or {}, rules["model"], rules["added_tokens"]
        usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        usual = usual and not (rules["normalizer"] or model.get("ignore_merges") or model.get("dropout"))
        # Marks within added tokens, which are found before anything is split, must stay where they are.
        marks = set(string.punctuation) - {"'"} - set("".join(token["content"] for token in added))
        self.marks = np.isin(np.arange(256), list(map(ord, marks)) if usual else [])
        # "Ġ" stands for a space. Words stay apart if no token has one after a letter; "Â" starts no letter.
        self.merger = None
        if usual and not any("Ġ" in name.lstrip("Ġ") and "Â" not in name for name in vocabulary):
            self.merger = Tokenizer.from_str(tokenizer_json)
            self.merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode_words(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the bytes of 32-bit integers."""
        return [array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_together(self, words: list[bytes], tokenizer: Tokenizer) -> list[bytes]:
        """As ``encode_words``, for words that start with white space and end without, which makes them one text.

        The ids' sizes in bytes tell where each word's end.
        """
        found = []
        for start in range(0, len(words), TOGETHER):
            some = words[start : start + TOGETHER]
            text = tokenizer.encode_batch_fast([b"".join(some).decode()], add_special_tokens=False)[0]
            ids = np.array(text.ids, np.int32)
            ends = 4 * (np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(list(map(len, some)))) + 1)
            data, ends = ids.tobytes(), ends.tolist()
            found += [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        return found

    def ids_of(self, words: list[bytes]) -> list[bytes]:
        """As ``encode_words``, for distinct words; those not met for long are forgotten."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, words))
        new: tuple[list[bytes], ...] = [], [], []
        for word in (word for word, ids in zip(words, found, strict=True) if ids is None):
            if ids := self.older.get(word):
                self.known[word] = ids
            elif self.merger and LETTERS.fullmatch(word):
                new[0].append(word)
            else:
                new[1 if word[0] in SPACES and word[-1] not in SPACES else 2].append(word)
        self.known.update(zip(new[0], self.encode_together(new[0], self.merger), strict=True))
        self.known.update(zip(new[1], self.encode_together(new[1], self.tokenizer), strict=True))
        self.known.update(zip(new[2], self.encode_words([word.decode() for word in new[2]]), strict=True))
        return [ids or self.known[word] for word, ids in zip(words, found, strict=True)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each text's followed by the end id, and how many each has."""
        if not len(texts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        is_wide = pc.fill_null(pc.match_substring_regex(texts, f"[{WIDE_SPACE}]"), False)
        wide = np.flatnonzero(is_wide.to_numpy(zero_copy_only=False))
        words = Words(pc.if_else(is_wide, "", texts) if len(wide) else texts)
        # A piece is a word with the white space before it; what follows a text's last word is one more,
        # and so is the line feed that Words puts after each text, which stands for the end id.
        is_edge = np.zeros(len(words.data) + 1, bool)
        is_edge[1:-1] = LETTER[words.data[:-1]] & self.marks[words.data[1:]]
        for some in (0, words.ends, words.text_ends - 1, words.text_ends):
            is_edge[some] = True
        edges = np.flatnonzero(is_edge)
        offsets, data = pa.py_buffer(edges), pa.py_buffer(words.data)
        coded = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, offsets, data]).dictionary_encode()
        _, offsets, data = coded.dictionary.buffers()
        ends, data = np.frombuffer(offsets, np.int64, len(coded.dictionary) + 1).tolist(), data.to_pybytes()
        distinct = [data[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        found = [*self.ids_of(distinct), array("i", [END]).tobytes()]
        which, last = coded.indices.to_numpy().copy(), np.searchsorted(edges, words.text_ends) - 1
        which[last] = len(found) - 1
        sizes = np.array([len(ids) // 4 for ids in found])
        places = np.cumsum(sizes) - sizes
        lengths = sizes[which]
        ends = np.cumsum(lengths)
        ids = np.frombuffer(b"".join(found), np.int32)[np.arange(ends[-1]) + np.repeat(places[which] - ends + lengths, lengths)]
        counts = np.diff(ends[last], prepend=0)
        if len(wide):
            each = np.split(ids, np.cumsum(counts)[:-1])
            for k, whole in zip(wide, self.encode_words(texts.take(pa.array(wide)).to_pylist()), strict=True):
                each[k] = np.append(np.frombuffer(whole, np.int32), np.int32(END))
            ids, counts = np.concatenate(each), np.array([len(some) for some in each])
        return ids, counts


def return_memory() -> None:
    """Hand freed memory back to the system: workers are reused, and would keep it from whatever runs next."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode every row of ``docs`` and write the token files to the new folder ``path``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def bunch(place: int, keys: list, sizes: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(ids)
        blocks, sums = [], []
        for start in range(0, len(every), BLOCK * LANES):
            some = every[start : start + BLOCK * LANES]
            blocks += encode(some)
            sums += [zlib.crc32(some[k : k + BLOCK].astype("<u4").tobytes()) for k in range(0, len(some), BLOCK)]
        row = {
            "part": TaskContext.get().partitionId(), "place": place, "doc_ids": keys, "n_tokens": np.concatenate(sizes),
            "n_ids": len(every), "blocks": blocks, "checksums": sums,
        }
        return pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([
        ("part", pa.int32()), ("place", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
        ("n_ids", pa.int64()), ("blocks", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from bunches(batches)
        return_memory()

    def bunches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        place, keys, sizes, ids = 0, [], [], []
        for part in pieces(batches, "text", PIECE):
            keys += part["key"].to_pylist()
            found, counts = encoder.encode(part["text"])
            ids.append(found)
            sizes.append(counts)
            if sum(map(len, ids)) >= BLOCK * LANES:
                yield bunch(place, keys, sizes, ids)
                place, keys, sizes, ids = place + 1, [], [], []
        if keys:
            yield bunch(place, keys, sizes, ids)

    plain = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ordered = plain.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(run, FILE).write.parquet(path)


def place_rows(files: DataFrame) -> DataFrame:
    """Token file rows with ``start``, the number of ids in all rows before each."""
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("offset"))
    within = F.coalesce(F.sum("n_ids").over(before.partitionBy("part").orderBy("place")), F.lit(0))
    places = files.select("part", "place", within.alias("within")).join(offsets, "part")
    starts = places.select("part", "place", (F.col("offset") + F.col("within")).alias("start"))
    return files.join(starts, ["part", "place"])


def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For some documents at a time: their ids, starts, ends in the token ids that follow, and those.

    Every block's checksum is compared first.
    """
    for row in (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(len(batch))):
        blocks, doc_ids, sizes = row["blocks"], pa.array(row["doc_ids"], pa.int64()), np.array(row["n_tokens"])
        total, ends = row["n_ids"], np.cumsum(sizes)
        ids = np.empty(total, "<i4")
        for k in range(0, len(blocks), LANES):
            some = ids[k * BLOCK : (k + LANES) * BLOCK]
            some[:] = decode(blocks[k : k + LANES], len(some))
        for k, checksum in enumerate(row["checksums"]):
            if zlib.crc32(ids[k * BLOCK : (k + 1) * BLOCK]) != checksum:
                raise ValueError(f"damaged token file: part {row['part']}, row {row['place']}, block {k}")
        for low in range(0, len(sizes), 1000):
            some = slice(low, low + 1000)
            first = ends[low] - sizes[low]
            yield doc_ids[some], row["start"] + ends[some] - sizes[some], ends[some] - first, ids[first : ends[some][-1]]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids in all documents before it) and ``ids`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, starts, ends, ids in decode_rows(batches):
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts), lists], ["doc_id", "start", "ids"])

    return place_rows(spark.read.parquet(path)).mapInArrow(run, "doc_id long, start long, ids array<int>")


def check_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ``start``, number of ids and the checksum of their little-endian 32-bit form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = None
        for doc_ids, starts, ends, ids in decode_rows(batches):
            sizes = np.diff(ends, prepend=0)
            sums = [zlib.crc32(ids[b - n : b]) for n, b in zip(sizes.tolist(), ends.tolist(), strict=True)]
            columns = [doc_ids, pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])
        del ids
        return_memory()

    return place_rows(spark.read.parquet(path)).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write token files to a new folder beside the checkpoints and describe each document from them."""
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark)}/token-files/{uuid.uuid4().hex}"
    write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return check_token_files(spark, path)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place, token count and checksum, read back from freshly written token files."""
    return store_tokens(read_documents(spark, source_dir))
