"""Encode and decode documents using a byte-level BPE file from the ``tokenizers`` library.

Text is processed in chunks: special tokens are extracted, the rest is normalized and split into
words, and the words are fed to the streaming transducer in ``bpe_transducer``. Apart from its input
and output, a task holds one chunk, one window and a bounded cache, regardless of word length.
"""

import json
import os
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame

from callweave.llm.arrays import offsets
from callweave.llm.bpe_transducer import (
    BYTE_LETTERS,
    MergeList,
    StreamDecoder,
    Transducer,
    build_decode_table,
)
from callweave.llm.tasks import append_columns

CHUNK_CHARS = 1 << 16

# The default split pattern of the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Split patterns need at most this many characters of lookahead to find a word boundary.
_SPLIT_LOOKAHEAD = 2
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Normalization never composes these characters with the preceding one.
_STARTER = regex.compile(r"[^\p{M}\u1160-\u11ff]|\Z")
_BEYOND_LATIN = regex.compile(r"[^\x00-\u034f]")
_CACHE_MAX_WORDS = 1 << 19
_CACHE_MAX_WORD_CHARS = 32
_IDS_PER_STEP = 1 << 14


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(
    docs_df: DataFrame, tokenizer_path: str, *, packed=False
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``, without shuffling or adding special tokens.

    The ids are an array or, if ``packed``, little-endian unsigned 32-bit integers in one binary value.
    Null or empty text has no tokens. Rows are encoded independently, so duplicates are preserved. Existing
    ``n_tokens`` and ``token_ids`` columns are overwritten.
    """
    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return _apply_tokenizer(
        docs_df, tokenizer_path, "text", partial(_encode, packed=packed), schema
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str, *, readable=False
) -> DataFrame:
    """Decode ``token_ids`` (array or packed) into a new ``decoded`` column, including special tokens.

    Uses the tokenizer file's decoder; if it has none, the token strings are joined with spaces.
    With ``readable``, token bytes are always decoded and end-of-word suffixes become spaces.
    Null input decodes to an empty string, and null or unknown ids are skipped.
    """
    return _apply_tokenizer(
        encoded_df,
        tokenizer_path,
        "token_ids",
        partial(_decode, readable=readable),
        "decoded string",
    )


def round_trip_documents(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Fuse packed ``encode_documents`` and ``decode_documents`` to use one Python worker per task, not two."""

    def encode_and_decode(tokenizer: Tokenizer, texts: pa.Array) -> list:
        counts, ids = _encode(tokenizer, texts, packed=True)
        return [counts, ids, *_decode(tokenizer, ids, readable=False)]

    return _apply_tokenizer(
        docs_df,
        tokenizer_path,
        "text",
        encode_and_decode,
        "n_tokens long, token_ids binary, decoded string",
    )


class Tokenizer:
    """A streaming BPE tokenizer. Tasks receive only its JSON definition and build the lookup tables lazily."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        normalizers = _get_component_steps(config["normalizer"], "normalizers")
        self._composes, self._lowers = (
            {"type": kind} in normalizers for kind in ("NFC", "Lowercase")
        )
        self._pattern = _split_pattern(
            _get_component_steps(config["pre_tokenizer"], "pretokenizers")
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._decodes_bytes = config["decoder"] is not None
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        _require_supported(
            config, normalizers, keeps_space=bool(self._pattern.search(" \n"))
        )

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load a tokenizer file. Raises ``ValueError`` if it uses a feature unsupported in streaming."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @cached_property
    def merges(self) -> MergeList:
        """The merge list, with its lookahead."""
        model = json.loads(self._definition)["model"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return MergeList(model["vocab"], pairs, self._word_end)

    def encode(self, text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[bytes]:
        """Yield the packed token ids of ``text`` as soon as further input cannot change them."""
        start = 0
        for special_match in self._special.finditer(text):
            yield from self._encode_span(
                text, start, special_match.start(), chunk_chars
            )
            yield _pack_ids([self._special_ids[special_match[0]]])
            start = special_match.end()
        yield from self._encode_span(text, start, len(text), chunk_chars)

    def decoder(self, *, readable=False) -> StreamDecoder:
        """Return a new decoder; see ``decode_documents``."""
        if readable or self._decodes_bytes:
            return StreamDecoder(self._token_bytes)
        return StreamDecoder(self._token_names, b" ")

    def _encode_span(
        self, text: str, start: int, stop: int, chunk_chars: int
    ) -> Iterator[bytes]:
        transducer = Transducer(self.merges)
        carryover = ""
        while start < stop:
            end = _STARTER.search(text, min(start + chunk_chars, stop), stop).start()
            chunk, words = self._split(carryover, text[start:end])
            start = end
            carryover = _pop_incomplete_suffix(chunk, words) if end < stop else ""
            if transducer.pending and words:
                yield _pack_ids(
                    transducer.feed(words.pop(0).encode()) + transducer.finish()
                )
            yield b"".join(map(self._memo.__getitem__, words))
            # For a long incomplete word, carry over only enough for the pattern to resume mid-word.
            if len(carryover) > 4 * _SPLIT_LOOKAHEAD:
                yield _pack_ids(
                    transducer.feed(carryover[: -2 * _SPLIT_LOOKAHEAD].encode())
                )
                carryover = carryover[-2 * _SPLIT_LOOKAHEAD :]

    def _split(self, carryover: str, chunk: str) -> tuple[str, list[str]]:
        """Normalize ``chunk``, prepend ``carryover``, and return the combined text and its words."""
        if not (carryover + chunk).isascii() and any(
            map(
                _is_unicode_version_sensitive,
                set(_BEYOND_LATIN.findall(carryover + chunk)),
            )
        ):
            normalizer, pre_tokenizer = self._library_steps
            text = carryover + (
                normalizer.normalize_str(chunk) if normalizer else chunk
            )
            return text, [
                text[start:end]
                for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)
            ]
        if self._composes:
            chunk = unicodedata.normalize("NFC", chunk)
        if self._lowers:
            # The tokenizers library lowercases each character independently, so it never produces a final sigma.
            chunk = chunk.replace("Σ", "σ").lower()
        return carryover + chunk, self._pattern.findall(
            carryover + chunk, concurrent=False
        )

    @cached_property
    def _memo(self) -> "_Memo":
        return _Memo(Transducer(self.merges))

    @cached_property
    def _library_steps(self) -> tuple:
        hf_tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        return hf_tokenizer.normalizer, hf_tokenizer.pre_tokenizer

    @cached_property
    def _token_names(self) -> pa.BinaryArray:
        return build_decode_table(self._spellings(), b" ")

    @cached_property
    def _token_bytes(self) -> pa.BinaryArray:
        char_to_byte = {char: byte for byte, char in enumerate(BYTE_LETTERS)}
        id_to_bytes = self._spellings()
        for token_id in id_to_bytes.keys() - self._special_ids.values():
            token = id_to_bytes[token_id].decode()
            chars = token.removesuffix(self._word_end)
            id_to_bytes[token_id] = bytes(map(char_to_byte.get, chars)) + b" " * (
                chars != token
            )
        return build_decode_table(id_to_bytes)

    def _spellings(self) -> dict[int, bytes]:
        token_to_id = json.loads(self._definition)["model"]["vocab"] | self._special_ids
        return {token_id: token.encode() for token, token_id in token_to_id.items()}


class _Memo(dict):
    """A cache of packed token ids by word. Stores only short words and is cleared when full."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self._transducer = transducer

    def __missing__(self, word: str) -> bytes:
        ids = _pack_ids(
            self._transducer.feed(word.encode()) + self._transducer.finish()
        )
        if len(self) >= _CACHE_MAX_WORDS:
            self.clear()
        if len(word) <= _CACHE_MAX_WORD_CHARS:
            self[word] = ids
        return ids


def _apply_tokenizer(
    rows: DataFrame, tokenizer_path: str, column: str, batch_fn: Callable, schema: str
) -> DataFrame:
    broadcast_tokenizer = rows.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path)
    )
    drop_input = column == "text"
    return append_columns(
        rows,
        [column],
        lambda values: batch_fn(broadcast_tokenizer.value, values),
        schema,
        consume=drop_input,
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array, *, packed: bool) -> list:
    encoded = [
        b"".join(tokenizer.encode(text)) for text in texts.fill_null("").to_pylist()
    ]
    counts = [len(ids) // 4 for ids in encoded]
    if packed:
        return [counts, pa.array(encoded, pa.binary())]
    return [
        counts,
        pa.ListArray.from_arrays(
            offsets(counts), np.frombuffer(b"".join(encoded), "<i4")
        ),
    ]


def _decode(tokenizer: Tokenizer, rows: pa.Array, *, readable: bool) -> list:
    decoder = tokenizer.decoder(readable=readable)
    texts = []
    for ids in map(_unpack_ids, rows):
        batches = (
            ids[start : start + _IDS_PER_STEP]
            for start in range(0, len(ids), _IDS_PER_STEP)
        )
        texts.append("".join([*map(decoder.feed, batches), decoder.finish()]))
    return [texts]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack_ids(row: pa.Scalar) -> np.ndarray:
    if row.is_valid and pa.types.is_list(row.type):
        return row.values.drop_null().to_numpy()
    return np.frombuffer(row.as_py() or b"", "<u4")


def _pop_incomplete_suffix(text: str, words: list[str]) -> str:
    """Pop trailing words that further input could change, and return the suffix of ``text`` containing them."""
    suffix_start = len(text)
    while (
        words
        and (start := text.rfind(words[-1], 0, suffix_start)) + len(words[-1])
        > len(text) - _SPLIT_LOOKAHEAD
    ):
        suffix_start = start
        words.pop()
    return text[suffix_start:]


@cache
def _is_unicode_version_sensitive(character: str) -> bool:
    """Return whether Python and ``tokenizers`` may disagree on a character due to different Unicode versions."""
    category = unicodedata.category(character)
    return category == "Cn" or (
        category[0] == "M" and unicodedata.ucd_3_2_0.category(character) == "Cn"
    )


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _split_pattern(steps: list[dict]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return regex.compile(pattern)
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _require_supported(
    config: dict, normalizers: list[dict], *, keeps_space: bool
) -> None:
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if normalizers else []),
    ]
    # Collapsing whitespace is a no-op when the split pattern drops all whitespace.
    normalizer_types = [
        step["type"] for step in normalizers if keeps_space or step != _COLLAPSE_SPACE
    ]
    checks = {
        "model": model["type"] == "BPE"
        and not any(map(model.get, unsupported_options)),
        "normalizer": normalizer_types
        == [kind for kind in ("NFC", "Lowercase") if kind in normalizer_types],
        "added token": not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        ),
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
    }
    if failed_checks := [
        name for name, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(f"unsupported {', '.join(failed_checks)}")
