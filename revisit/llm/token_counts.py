"""Token counting for ``tokenizers`` (.json) and ``sentencepiece`` (.model) vocabularies.

Counting runs in an Arrow UDF that returns only lengths, so it needs no shuffle and no token ids leave Python.
An encoding uses about 100 times the memory of its text. Texts are therefore split at safe boundaries
that no token can span, and the segments are encoded in batches balanced by byte size. Segments repeat
throughout a corpus, so each worker caches their token counts and encodes only the cache misses.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revisit.llm.batches import (
    slice_by_weight,
    broadcast_vocabulary,
    byte_sizes,
    prepare_workers,
)
from revisit.llm.corpus import sanitise_utf8, to_utf8_bytes
from revisit.schema import InputError, require_columns

Encode = Callable[[list[str]], list[list[int]]]

# Split on a single space between two words. The space stays with the next word, or is dropped if the
# tokenizer adds its own prefix space to every text.
_SPLIT_PATTERNS = (re.compile(r"(?<=\S)(?= \S)"), re.compile(r"(?<=\w) (?=\w)"))
# Matches a token that spans a split boundary. Vocabularies encode a space as itself, Ġ or ▁, and byte-level ones
# encode other whitespace with Ċ, ĉ, č and Âł.
_CROSS_BOUNDARY_PATTERN = re.compile("[^ Ġ▁ĊĉčÂł\\s][ Ġ▁]")
_VALIDATION_TEXT = (
    "It's one of the 12 345 words,  isn't it ? Ça va\n déjà . 東京 タワー <s> a_b end "
)
_MAX_CACHE_BYTES = 48 << 20


def _load_hf_tokenizer(content: bytes) -> tuple[Encode, Iterable[str]]:
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = (
        token.content + " " * token.rstrip
        for token in tokenizer.get_added_tokens_decoder().values()
    )

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return encode, chain(tokenizer.get_vocab(), added_tokens)


def _load_sentencepiece(content: bytes) -> tuple[Encode, Iterable[str]]:
    model = SentencePieceProcessor(model_proto=content)
    return lambda texts: model.encode(texts, num_threads=1), model.id_to_piece(
        list(range(len(model)))
    )


_TOKENIZER_LOADERS = {".json": _load_hf_tokenizer, ".model": _load_sentencepiece}


class TokenCounter:
    """Counts tokens within a single process.

    A split pattern is safe if no vocabulary token spans a boundary and splitting the validation text
    preserves its token ids. If no pattern is safe, texts are encoded without splitting.
    """

    def __init__(self, content: bytes, suffix: str, batch_bytes: int):
        self._encode, vocabulary = _TOKENIZER_LOADERS[suffix](content)
        self._batch_bytes = batch_bytes
        self._lengths: dict[str, int] = {}
        self._remembered_bytes = 0
        split_patterns = (
            ()
            if any(map(_CROSS_BOUNDARY_PATTERN.search, vocabulary))
            else _SPLIT_PATTERNS
        )
        self.cut = next(filter(self._keeps_ids, split_patterns), None)

    def _keeps_ids(self, pattern: re.Pattern) -> bool:
        return (
            list(chain(*self._encode(pattern.split(_VALIDATION_TEXT))))
            == self._encode([_VALIDATION_TEXT])[0]
        )

    def _stretches(self, text: str) -> Iterator[str]:
        """Yield roughly batch-sized chunks of a text, so that each list of segments stays small."""
        start = 0
        while self.cut and (
            boundary := self.cut.search(text, start + self._batch_bytes)
        ):
            yield text[start : boundary.start()]
            start = boundary.end()
        yield text[start:]

    def _count_batch(self, chunks: list[str]) -> list[int]:
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            self._lengths, self._remembered_bytes = {}, 0
        chunk_segments = [
            self.cut.split(chunk) if self.cut else [chunk] for chunk in chunks
        ]
        uncached = list(
            set(
                filterfalse(
                    self._lengths.__contains__, chain.from_iterable(chunk_segments)
                )
            )
        )
        self._lengths.update(zip(uncached, map(len, self._encode(uncached))))
        self._remembered_bytes += 100 * len(uncached) + sum(map(len, uncached))
        return [
            sum(map(self._lengths.__getitem__, segments)) for segments in chunk_segments
        ]

    def count(self, texts: list[str]) -> list[int]:
        totals = [0] * len(texts)
        indexed_chunks = [
            (index, chunk)
            for index, text in enumerate(texts)
            for chunk in self._stretches(text)
        ]
        for batch in slice_by_weight(
            [len(chunk.encode()) for _, chunk in indexed_chunks], self._batch_bytes
        ):
            text_indices, chunks = zip(*indexed_chunks[batch])
            for index, token_count in zip(
                text_indices, self._count_batch(list(chunks))
            ):
                totals[index] += token_count
        return totals


@lru_cache(maxsize=1)
def _get_token_counter(content: bytes, suffix: str, batch_bytes: int) -> TokenCounter:
    return TokenCounter(content, suffix, batch_bytes)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = 128 << 10
) -> DataFrame:
    """Add or replace the ``n_bytes`` (UTF-8) and ``n_tokens`` columns, computed on each row's full ``text``.

    Counts match the tokenizer library's, without BOS, EOS or other added tokens, truncation or
    padding; special tokens inside a text get the library's default handling. Null and empty texts
    have 0 bytes and 0 tokens. Rows are counted independently, so ids, duplicate rows and other
    columns pass through unchanged, and an empty input returns an empty DataFrame.
    """
    require_columns(docs, ["text"], "the corpus")
    suffix = Path(tokenizer_path).suffix
    if suffix not in _TOKENIZER_LOADERS:
        raise InputError(f"{tokenizer_path} is neither a .json nor a .model tokenizer")
    prepare_workers(docs.sparkSession)
    vocabulary_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("long")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        counter = _get_token_counter(vocabulary_broadcast.value, suffix, batch_bytes)
        counts = (
            counter.count(texts[batch].to_pylist())
            for batch in slice_by_weight(byte_sizes(texts))
        )
        return pa.array(chain.from_iterable(counts), pa.int64())

    return docs.withColumns(
        {
            "n_bytes": F.length(to_utf8_bytes("text")).cast("long"),
            "n_tokens": token_count_udf(sanitise_utf8("text")),
        }
    )
