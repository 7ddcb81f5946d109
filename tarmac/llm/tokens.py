"""Token ids of a corpus in packed blocks: Simple-8b words of 64 bits, with an offset per document."""

from __future__ import annotations

import re
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tarmac.llm.storage import part_starts, releasing

# Selector s > 0 packs COUNTS[s] ids of 60 // COUNTS[s] bits each; selector 0 stands for one id of more than 60 bits,
# which follows behind the block's words.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_SELECTOR = {int(count): s for s, count in enumerate(COUNTS) if s}
_HEADER, _RUN = 4, 1020
# Words in a block, and bytes of text whose words are looked up together.
BLOCK_WORDS, LOOKUP_BYTES = 1 << 16, 1 << 21


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned ids into 64-bit words, and return those too long for any word apart."""
    ids = ids.astype(np.uint64)
    size = len(ids)
    selectors = np.zeros(size, np.int8)
    widths = np.frexp(ids.astype(float))[1].astype(np.uint8)
    widest = widths  # of the next `count` ids from each position on
    left = _RUN - np.arange(size) % _RUN
    for count in range(1, min(COUNTS.max(), size) + 1):
        if count in _SELECTOR:
            fits = (widest <= 60 // count) & (left[:len(widest)] >= count)
            if count > 1 and not fits.any():  # nor do more and narrower ones
                break
            selectors[:len(widest)][fits] = _SELECTOR[count]
        widest = np.maximum(widest[:-1], widths[count:])
    # Each word takes as many ids as fit.  No word spans two runs, so all runs are walked at once.
    starts, at = np.zeros(size, bool), np.arange(0, size, _RUN)
    ends = np.minimum(at + _RUN, size)
    while len(at):
        starts[at] = True
        at = at + COUNTS[selectors[at]]
        at, ends = at[at < ends], ends[at < ends]
    starts = np.flatnonzero(starts)
    chosen = selectors[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen[chosen > 0]):
        count = COUNTS[selector]
        mine = np.flatnonzero(chosen == selector)
        for i in range(count):
            words[mine] |= ids[starts[mine] + i] << np.uint64(i * (60 // count))
    return words, ids[starts[chosen == 0]]


def unpack(words: np.ndarray, long_ids: np.ndarray) -> np.ndarray:
    """Undo :func:`pack`, all words of one selector at a time."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    ids = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    starts = ends - COUNTS[selectors]
    ids[starts[selectors == 0]] = long_ids
    for selector in np.unique(selectors[selectors > 0]):
        count = COUNTS[selector]
        mine = np.flatnonzero(selectors == selector)
        for i in range(count):
            ids[starts[mine] + i] = words[mine] >> np.uint64(i * (60 // count)) & np.uint64((1 << 60 // count) - 1)
    return ids


def block(ids: np.ndarray, ends: np.ndarray) -> bytes:
    """One block: four counts, the end of each document's ids, packed words, then ids too long to pack."""
    words, long_ids = pack(ids)
    header = np.array([len(ends), len(ids), len(words), len(long_ids)])
    return b"".join(part.astype("<u8").tobytes() for part in (header, ends, words, long_ids))


def documents_of(data: bytes) -> list[np.ndarray]:
    """The ids of each document of a block."""
    numbers = np.frombuffer(data, "<u8")
    documents, _, words, _ = map(int, numbers[:_HEADER])
    ends, body = numbers[_HEADER:_HEADER + documents], numbers[_HEADER + documents:]
    return np.split(unpack(body[:words], body[words:]), ends[:-1].astype(np.int64))


def runs(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes sum to about ``most``."""
    starts = np.unique((np.cumsum(sizes) - sizes) // most, return_index=True)[1].tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


class WordIds(dict):
    """Words mapped to numbers, and the token ids behind each number.

    Fits tokenizers that ignore case and drop white space, so that a text's
    ids are those of its words in turn.  Number 0 stands for the end of a text.
    """

    def __init__(self, tokenizer: str, end_id: int):
        super().__init__()
        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer), end_id
        self.model = self.tokenizer.model
        # Strings that the tokenizer takes out of a text before it ignores case.
        self.controls = "|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        self.forget()
        letters = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþß"
        self.letters = re.compile(rf"([{letters}]+)([!-/:-@\[-`{{-~]*)").fullmatch
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        signs = {byte: sign for c in letters for byte, sign in zip(c.encode(), spell(c)[0][0], strict=True)}
        self.signs = "".join(signs.get(byte, "\ufffe") for byte in range(256))

    def forget(self) -> None:
        """Start again with the end of a text and the empty word."""
        self.clear()
        self[""] = 1
        self.ids, self.ends = array("I", [self.end_id]), array("q", [0, 1, 1])

    def __missing__(self, word: str) -> int:
        match = self.letters(word if word.isascii() else word.lower())
        if not match:
            self.ids.extend(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif match[2]:  # punctuation behind letters is split off as a whole
            for known in [self[match[1]], self[match[2]]]:
                self.ids.extend(self.ids[self.ends[known]:self.ends[known + 1]])
        else:  # letters alone are not split; the model spells them byte by byte
            text = match[1] if word.isascii() else charmap_decode(match[1].encode(), "strict", self.signs)[0]
            self.ids.extend([token.id for token in self.model.tokenize(text)])
        self[word] = number = len(self.ends) - 1
        self.ends.append(len(self.ids))
        return number

    def lowered(self, texts: pa.Array) -> pa.Array:
        """Texts in lower case, so that fewer distinct words are looked up; those with a control string in any case stay as they are."""
        lower = pc.ascii_lower(texts)
        if not self.controls:
            return lower
        return pc.if_else(pc.match_substring_regex(lower, self.controls, ignore_case=True), texts, lower)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """The number of each word; every distinct one is looked up once."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(self.__getitem__, distinct), np.int64, len(distinct))[encoded.indices.to_numpy()]

    def expanded(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many words in turn, and how many each has."""
        ids, ends = np.frombuffer(self.ids, np.uint32), np.frombuffer(self.ends, np.int64)
        starts, upto = ends[numbers], ends[numbers + 1]
        sizes = upto - starts
        return ids[np.repeat(upto - np.cumsum(sizes), sizes) + np.arange(sizes.sum())], sizes


# A task remembers up to so many words that it has looked up.  None outlive it: its worker also serves other jobs, whose
# memory they would take.
REMEMBERED = 500_000
_words: dict[tuple[int, int], WordIds] = {}


def _encoder(tokenizer: str, end_id: int):
    def known() -> WordIds:
        key = zlib.crc32(tokenizer.encode()), end_id
        if key not in _words:
            _words[key] = WordIds(tokenizer, end_id)
        elif len(_words[key]) > REMEMBERED:
            _words[key].forget()
        return _words[key]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for rows in runs(pc.binary_length(texts).to_numpy(), LOOKUP_BYTES):
                words = known()
                split = pc.ascii_split_whitespace(words.lowered(texts[rows]))
                sizes = pc.list_value_length(split).to_numpy()
                numbers = np.insert(words.numbers(split.flatten()), np.cumsum(sizes), 0)
                sizes = sizes + 1
                ends = np.cumsum(sizes)
                for part in runs(sizes, BLOCK_WORDS):
                    start = ends[part.start] - sizes[part.start]
                    ids, lengths = words.expanded(numbers[start:ends[part.stop - 1]])
                    names = batch.column(0)[rows][part].to_pylist()
                    data = block(ids, np.cumsum(lengths)[ends[part] - start - 1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([names], pa.list_(pa.int64())), pa.array([before]), pa.array([len(ids)]),
                         pa.array([data], pa.binary())], ["documents", "before", "ids", "block"])
                    before += len(ids)
        known().forget()
    return encode


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode whole texts and write their ids in ascending order of ``id_col`` to a new folder.

    ``tokenizer`` is the JSON text of a tokenizer that ignores case and drops
    white space.  Each document's ids end with ``end_id``; null texts have only
    that.  Rows that repeat an id follow by text hash; null ids come first.
    The files are Parquet, one row per block, and the folder is written as a
    whole or not at all.
    """
    order = ["id", "hash"]
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("hash"))
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
     .mapInArrow(releasing(_encoder(tokenizer, end_id)), "documents array<bigint>, before bigint, ids bigint, block binary")
     .withColumn("part", F.spark_partition_id()).write.parquet(folder))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks of a folder, each with ``start``, the number of ids in all blocks before it."""
    blocks = spark.read.parquet(folder)
    # One row per written partition, however many blocks it has.
    parts = part_starts(blocks, F.col("ids")).select("part", F.col("before").alias("earlier"))
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("earlier") + F.col("before")).drop("earlier", "before")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for names, start, data in zip(*(batch.column(n).to_pylist() for n in ("documents", "start", "block")), strict=True):
            documents = documents_of(data)
            sizes = np.array([len(d) for d in documents])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes),
                 pa.array([zlib.crc32(d.astype("<u4").tobytes()) for d in documents], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_index(blocks: DataFrame) -> DataFrame:
    """Per document of :func:`read_tokens`: ``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of its ids as 32-bit numbers."""
    return blocks.select("documents", "start", "block").mapInArrow(
        releasing(_digests), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
