"""Token ids of whole texts, by a public tokenizer file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tipscope.llm.hashing import chunks

#: File in the folder that ``TOKENIZER_DIR`` names, used unless a path is given.
DEFAULT_FILE = "word_bpe_49k.json"
#: Id that ends each document.
END_ID = 1
#: Bytes that a task spends on remembering the ids of pieces and words before it starts afresh.
REMEMBERED_BYTES = 160 << 20
#: What a remembered text takes besides its characters and ids.
ENTRY_BYTES = 160
#: Bytes of text that are encoded in one go; a longer single text is taken alone.
SLICE_BYTES = 1 << 21
#: What a vocabulary appends to an id that ends a word.
WORD_END = "</w>"


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file's content, which tasks get instead of a path that they may not reach."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(encoding="utf-8")


def _word_rule(spec: dict) -> regex.Pattern | None:
    """The pattern by which a tokenizer cuts lower-cased text into words, where it has one."""
    normal = (spec.get("normalizer") or {}).get("normalizers", [])
    cut = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
    matches = cut.get("type") == "Split" and cut["behavior"] == "Removed" and cut["invert"]
    if matches and {"type": "Lowercase"} in normal and spec["model"].get("end_of_word_suffix") == WORD_END:
        return regex.compile(f"\\n|{cut['pattern']['Regex']}")
    return None


def _for_words(spec: dict) -> str:
    """The same tokenizer for words that are lower-cased and cut already, parted by spaces."""
    cut = [{"type": "WhitespaceSplit"}, *spec["pre_tokenizer"]["pretokenizers"][1:]]
    changed = {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": cut}, "added_tokens": []}
    return json.dumps(spec | changed)


def _strings(column: pa.Array) -> list[str]:
    """An Arrow column as a list, several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


class Known:
    """Texts with their ids, which lie one after the other in a single array."""

    def __init__(self, dtype: np.dtype) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = np.zeros(0, dtype)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.characters = 0

    def find(self, texts: list[str]) -> np.ndarray:
        """Each text's number, -1 for a new one."""
        return np.fromiter(map(self.numbers.get, texts, repeat(-1)), np.int64, len(texts))

    def add(self, texts: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        """Remember new texts, whose ids end at ``ends`` in ``ids``."""
        self.numbers.update(zip(texts, range(len(self.starts), len(self.starts) + len(texts)), strict=True))
        starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
        self.starts = np.concatenate([self.starts, len(self.ids) + starts])
        self.sizes = np.concatenate([self.sizes, ends - starts])
        self.ids = np.concatenate([self.ids, ids])
        self.characters += sum(map(len, texts))

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts with these numbers, and where each text's ids end."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[numbers] - ends + sizes, sizes) + np.arange(sizes.sum())], ends

    def n_bytes(self) -> int:
        return len(self.starts) * ENTRY_BYTES + self.characters + self.ids.nbytes


class Encoder:
    """Encodes texts piece by piece and remembers each piece's ids.

    A piece is a run of characters without ASCII white space. The tokenizer
    drops white space and never joins characters across it, so the pieces'
    ids, one after the other, are the text's. Where the tokenizer lower-cases
    texts, cuts them into words by a pattern and marks the last id of a word,
    new pieces in Latin script are cut by that pattern, and all their new words
    are encoded together.
    """

    def __init__(self, spec: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()
        self.rule = _word_rule(json.loads(spec))
        if self.rule:
            self.word_tokenizer = Tokenizer.from_str(_for_words(json.loads(spec)))
            special = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
            #: Found in pieces that the whole tokenizer has to encode.
            self.beyond_rule = "|".join(["[^\\x00-\u012f\u0131-\u024f]", *special])
            vocabulary = self.tokenizer.get_vocab()
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[k for word, k in vocabulary.items() if word.endswith(WORD_END)]] = True

    def _forget(self) -> None:
        self.pieces = Known(self.dtype)
        self.words = Known(self.dtype)
        # The first word has no ids; it closes each piece in a list of words.
        self.words.add(["\n"], np.zeros(0, self.dtype), np.zeros(1, np.int64))

    def _learn_by_rule(self, pieces: list[str]) -> None:
        words = self.rule.findall("\n".join(pieces).lower() + "\n")
        numbers = self.words.find(words)
        is_new = numbers < 0
        if is_new.any():
            found = list(compress(words, is_new))
            new = list(set(found))
            ids = self.word_tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids
            ids = np.array(ids, self.dtype)
            self.words.add(new, ids, np.flatnonzero(self.last[ids]) + 1)
            numbers[is_new] = self.words.find(found)
        ids, ends = self.words.take(numbers)
        self.pieces.add(pieces, ids, ends[numbers == 0])

    def _learn(self, pieces: pa.Array) -> None:
        if self.rule:
            beyond = pc.match_substring_regex(pieces, self.beyond_rule)
            by_rule = _strings(pieces.filter(pc.invert(beyond)))
            if by_rule:
                self._learn_by_rule(by_rule)
            pieces = pieces.filter(beyond)
        texts = _strings(pieces)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        self.pieces.add(texts, np.fromiter(chain.from_iterable(found), self.dtype), ends)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Ids of every text and the end id, as little-endian integers of ``dtype``; a null text counts as empty."""
        if self.pieces.n_bytes() + self.words.n_bytes() > REMEMBERED_BYTES:
            self._forget()
        cut = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = cut.flatten().dictionary_encode()
        distinct = _strings(coded.dictionary)
        numbers = self.pieces.find(distinct)
        is_new = numbers < 0
        if is_new.any():
            self._learn(coded.dictionary.filter(pa.array(is_new)))
            numbers[is_new] = self.pieces.find(list(compress(distinct, is_new)))
        ids, ends = self.pieces.take(numbers[coded.indices.to_numpy()])
        text_ends = np.concatenate([[0], ends])[np.cumsum(pc.list_value_length(cut).to_numpy())]
        ids = np.insert(ids, text_ends, END_ID)
        offsets = np.concatenate([[0], text_ends + np.arange(1, len(texts) + 1)]) * self.dtype.itemsize
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """This process's encoder for a tokenizer file's content."""
    return Encoder(spec)


def encode_slices(spec: str, texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Ids of an Arrow column of texts, some rows at a time, each time with the first row's number.

    A null text counts as empty. Only one slice's pieces and ids are held at once.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    for first, last in chunks(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), SLICE_BYTES):
        yield first, encoder(spec)(texts.slice(first, last - first))


def count_tokens(docs: DataFrame, tokenizer: str | None = None, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of ids of its text and the end id.

    A column of that name is replaced. A null or empty text has the end id
    only. Without ``keep_text`` the texts don't travel back from the encoder.
    """
    spec = tokenizer_text(tokenizer)
    docs = docs.drop("n_tokens")
    kept = [f for f in docs.schema.fields if keep_text or f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = encoder(spec).dtype.itemsize
            counts = [pc.divide(pc.binary_length(ids), size) for _, ids in encode_slices(spec, batch.column("text"))]
            counts = pa.concat_arrays([pa.array([], pa.int64()), *counts])
            yield batch.select([f.name for f in kept]).append_column("n_tokens", counts)

    return docs.mapInArrow(run, StructType([*kept, StructField("n_tokens", LongType())]))
