"""Byte-level BPE encoding and decoding with the vocabulary from a tokenizer file.

The file's normalizer and pre-tokenizer split text into words, which ``PrefixEncoder`` maps to ids.
Texts are first split into *chunks* at guaranteed word boundaries, so Python encodes each distinct
chunk once and Arrow copies its ids to every occurrence.
"""

import json
import re
from array import array
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offermill.llm.prefix_encoder import PrefixEncoder
from offermill.llm.texts import (
    SLICE_BYTES,
    iter_batch_bounds,
    utf8_bytes,
    with_text_columns,
)

_MAX_CACHED_CHUNKS = 250_000
_CHUNKS_PER_BATCH = 16_384
# With an end-of-word suffix, a word's last symbol is shifted into this Unicode private-use block.
_WORD_END_BLOCK = 0xE000

# Byte-level vocabularies map printable Latin-1 bytes to themselves, the rest to code points 256+.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_SYMBOL_TO_BYTE = {
    chr(code): byte
    for code, byte in chain(
        zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES), zip(count(256), _NON_PRINTABLE_BYTES)
    )
}


class BpeCodec:
    """BPE encoder and decoder for Arrow arrays, without truncation or padding.

    The pre-tokenizer must follow the usual convention of ending a word after a run of letters and
    starting one where whitespace begins. Added tokens are matched literally in the raw text.
    """

    def __init__(self, tokenizer_file: str | Path) -> None:
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        _check_supported(config)
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        shift = _WORD_END_BLOCK if word_suffix else 0
        self._final = {symbol: chr(ord(symbol) + shift) for symbol in _SYMBOL_TO_BYTE}
        alphabet = {symbol: vocab[symbol] for symbol in _SYMBOL_TO_BYTE}
        alphabet |= {
            final: vocab[symbol + word_suffix] for symbol, final in self._final.items()
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self._encoder = PrefixEncoder(alphabet, merges)

        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._added = {
            token["content"]: array("i", [token["id"]]).tobytes()
            for token in added_tokens
        }
        longest_first = sorted(map(str.encode, self._added), key=len, reverse=True)
        self._added_pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        self._known = _build_id_table(self._added)

        self._restores_bytes = config["decoder"] is not None
        id_to_bytes = {
            token_id: self._spelling(token) for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in added_tokens
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each text."""
        content, offsets = utf8_bytes(texts)
        chunk_offsets = self._chunk_bounds(content, offsets)
        chunks = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(content)
        ).dictionary_encode()
        id_bytes, id_offsets = utf8_bytes(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        list_offsets = (
            id_offsets[np.searchsorted(chunk_offsets, offsets)] // 4
        ).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, id_bytes.view(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each id list to text. Null lists count as empty; null and unknown ids are skipped.

        With a byte-level decoder, the original bytes are restored and invalid UTF-8 becomes U+FFFD.
        Without a decoder, the raw vocabulary tokens are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(flat_ids, mask=is_unknown))
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        if tokens.null_count:
            null_indices = np.flatnonzero(
                tokens.is_null().to_numpy(zero_copy_only=False)
            )
            tokens = tokens.drop_null()
            offsets = offsets - np.searchsorted(null_indices, offsets)
        token_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
        if not self._restores_bytes:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _spelling(self, token: str) -> bytes:
        if self._restores_bytes and all(symbol in _SYMBOL_TO_BYTE for symbol in token):
            return bytes(map(_SYMBOL_TO_BYTE.get, token))
        return token.encode()

    def _chunk_bounds(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Split around texts and added tokens, after ASCII letters and before ASCII whitespace."""
        is_ascii = content < 0x80
        is_letter = (content | 0x20) - np.uint8(ord("a")) < 26
        is_space = (content == 0x20) | (content - np.uint8(0x09) < 5)
        ends_non_space = (content > 0x20) & is_ascii
        # These are the UTF-8 lead bytes for U+00C0 to U+07FF, a range with no whitespace.
        ends_non_space[1:] |= (content[:-1] >= 0xC3) & (content[:-1] <= 0xDF)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = (
            is_letter[:-1] & (is_ascii & ~is_letter)[1:]
            | ends_non_space[:-1] & is_space[1:]
        )
        if self._added and self._added_pattern.search(raw := content.tobytes()):
            for start, end in zip(offsets, offsets[1:]):
                for match in self._added_pattern.finditer(raw, start, end):
                    is_boundary[match.start() : match.end()] = False
                    is_boundary[list(match.span())] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary).astype(np.int32)

    def _packed_ids(self, chunks: pa.StringArray) -> pa.BinaryArray:
        """Return packed ids for distinct chunks, caching the first seen (usually most frequent)."""
        cache = self._known
        indices = pc.index_in(chunks, cache["chunk"]).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        misses = misses[pc.sort_indices(pc.ascii_lower(chunks.take(misses))).to_numpy()]
        indices[misses] = len(cache) + np.arange(len(misses))
        batches = np.split(
            misses, range(_CHUNKS_PER_BATCH, len(misses), _CHUNKS_PER_BATCH)
        )
        new_entries = [
            self._encode_chunks(chunks.take(batch).to_pylist()) for batch in batches
        ]
        cache = pa.concat_batches([cache, *new_entries])
        self._known = cache[: len(self._added) + _MAX_CACHED_CHUNKS]
        return cache["ids"].take(indices)

    def _encode_chunks(self, chunks: list[str]) -> pa.RecordBatch:
        chunk_words = {chunk: self._words(chunk) for chunk in chunks}
        unique_words = sorted(set(chain.from_iterable(chunk_words.values())))
        encoded = zip(self._encoder.encode(unique_words), unique_words)
        ids = {word: array("i", tokens).tobytes() for tokens, word in encoded}
        return _build_id_table(
            {
                chunk: b"".join(map(ids.get, words))
                for chunk, words in chunk_words.items()
            }
        )

    def _words(self, chunk: str) -> tuple[str, ...]:
        if self._normaliser is not None:
            chunk = self._normaliser.normalize_str(chunk)
        words = self._splitter.pre_tokenize_str(chunk)
        return tuple([word[:-1] + self._final[word[-1]] for word, _ in words])


def encode_texts(
    documents: DataFrame, codec: BpeCodec, column: str = "text"
) -> DataFrame:
    """Add or replace ``token_ids`` with the full text's ids (empty for null or empty text)."""
    return with_text_columns(
        documents, column, lambda texts: [codec.encode(texts)], "token_ids array<int>"
    )


def decode_ids(
    documents: DataFrame, codec: BpeCodec, column: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` by applying ``BpeCodec.decode`` to the token ids."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            sizes = 4 * ids.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            yield from (
                codec.decode(ids[start:end])
                for start, end in iter_batch_bounds(sizes, SLICE_BYTES)
            )

    return documents.withColumn("decoded", F.arrow_udf(decode, "string")(column))


def round_trip_texts(
    documents: DataFrame, codec: BpeCodec, column: str = "text"
) -> DataFrame:
    """Encode and decode full texts in a single pass, treating null as empty.

    Adds or replaces ``packed_ids`` (little-endian uint32 ids, as in a training shard) and
    ``decoded`` (the text decoded from those ids). No rows are dropped.
    """

    def encode_and_decode(texts: pa.StringArray) -> list[pa.Array]:
        ids = codec.encode(texts)
        buffers = [4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")]
        packed = pa.Array.from_buffers(
            pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
        )
        return [packed, codec.decode(ids)]

    return with_text_columns(
        documents, column, encode_and_decode, "packed_ids binary, decoded string"
    )


def _build_id_table(ids_by_chunk: dict[str, bytes]) -> pa.RecordBatch:
    schema = pa.schema({"chunk": pa.string(), "ids": pa.binary()})
    return pa.record_batch(
        [list(ids_by_chunk), list(ids_by_chunk.values())], schema=schema
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (config["decoder"] or last_step)["type"] != "ByteLevel"
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
