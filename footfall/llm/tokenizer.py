"""Fast batch tokenization with output identical to the ``tokenizers`` library.

Texts are split into words at boundaries where a byte-level pre-tokenizer is guaranteed to split,
and each distinct word is encoded once. Words made of plain letters use vectorized BPE merges in
numpy. Other words fall back to the library, as do entire texts when the tokenizer fails the
compatibility checks in :class:`Encoder`.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from footfall.llm import arrays
from footfall.sources import files

BATCH_BYTES = 7 << 20

# Split patterns for the two families of byte-level tokenizers with known word boundaries.
_SPLIT_PATTERNS = (
    None,
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)
# Latin, Greek and Cyrillic letters that are stable under NFC and lowercase to a single character.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-Ωά-ώЀ-џ]+$"
_MAX_PLAIN_WORD_LENGTH = 40
_PROBE_TEXT = "Ab's  cd, ÉlanΣ 12.5\nNew\n\n line.\t<|endoftext|> é́ ?! 日本 "
_NO_MERGE = np.iinfo(np.int32).max


def get_tokenizer_path(name: str) -> str:
    """Resolve a file name against the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file, whose size is fixed. Paths without a URI scheme are local."""
    uri = path if ":/" in path else f"file://{os.path.abspath(path)}"
    return spark.sparkContext.broadcast(files.read_text(spark, uri))


@functools.lru_cache(maxsize=1)
def load(definition: str) -> Encoder:
    """Build an encoder from a tokenizer's JSON definition, cached per process."""
    return Encoder(definition)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, else the next code point from U+0100."""
    substitutes = iter(range(256, 512))
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _has_known_word_boundaries(spec: dict) -> bool:
    """Check whether every tokenizer component is compatible with :meth:`Encoder.word_offsets`."""
    model = spec["model"]
    *splits, last_step = _get_stage_steps(spec["pre_tokenizer"], "pretokenizers") or [
        {}
    ]
    pattern = splits[0].get("pattern", {}).get("Regex", "") if splits else None
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    supported_normalizers = (
        {"type": "NFC"},
        {"type": "Lowercase"},
        collapse_whitespace,
    )
    return (
        model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and len(splits) == (0 if last_step.get("use_regex", True) else 1)
        and pattern in _SPLIT_PATTERNS
        and all(
            step in supported_normalizers
            for step in _get_stage_steps(spec["normalizer"], "normalizers")
        )
        and all(symbol in model["vocab"] for symbol in _build_byte_alphabet())
        and not any(
            set(token["content"]) & set(" \n.,")
            or any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or token["content"].isalpha()
            for token in spec["added_tokens"]
        )
    )


class Encoder:
    """A tokenizer that does not add special tokens, truncate or pad."""

    def __init__(self, definition: str) -> None:
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.size = max(self.library.get_vocab().values()) + 1
        spec = json.loads(self.library.to_str())
        self._by_word = _has_known_word_boundaries(spec)
        if self._by_word:
            self._read_merges(spec["model"])
            self._by_word = self.encode(pa.array([_PROBE_TEXT]))[
                0
            ].as_py() == self._ask(_PROBE_TEXT)
        self.is_lossless = (
            self._by_word
            and self._keeps_space
            and not (spec["normalizer"] or spec["model"]["end_of_word_suffix"])
        )

    def _read_merges(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner = np.array(
            [vocab[symbol] for symbol in _build_byte_alphabet()], np.int32
        )
        self._final = np.array(
            [vocab.get(s + suffix, 0) for s in _build_byte_alphabet()], np.int32
        )
        merges = {
            vocab[left] * self.size + vocab[right]: vocab[left + right]
            for left, right in model["merges"]
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array(list(merges.values()), np.int32)
        normalizer = self.library.normalizer
        probe = normalizer.normalize_str(" A") if normalizer else " A"
        probe = self.library.pre_tokenizer.pre_tokenize_str(probe)[0][0]
        self._keeps_space, self._lowers = len(probe) == 2, probe.endswith("a")

    @functools.cached_property
    def token_bytes(self) -> pa.Array:
        """The raw bytes of each token, indexed by id. Only valid for lossless tokenizers."""
        byte_decoder = {
            ord(symbol): byte for byte, symbol in enumerate(_build_byte_alphabet())
        }
        tokens = [b""] * self.size
        for token, token_id in self.library.get_vocab(with_added_tokens=False).items():
            tokens[token_id] = token.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        for token_id, token in self.library.get_added_tokens_decoder().items():
            tokens[token_id] = token.content.encode()
        return pa.array(tokens, pa.binary())

    def word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets that split texts into non-empty, independently encodable words."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            # In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
            is_non_space = data > 0x20
            is_non_space[1:] &= data[:-1] != 0xC2
            is_non_space[2:] &= data[:-2] - np.uint8(0xE1) > 2
            is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
            is_newline = data == ord("\n")
            next_byte = data[1:]
            is_boundary[1:-1] = is_non_space[:-1] & (
                (next_byte == ord(" ")) | is_newline[1:]
            )
            is_boundary[1:-1] |= is_letter[:-1] & (
                (next_byte == ord(".")) | (next_byte == ord(","))
            )
            is_boundary[2:-1] |= is_non_space[:-2] & is_newline[1:-1] & is_letter[2:]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: arrays.ArrowColumn) -> pa.Array:
        """Encode each non-null text as a list of token ids."""
        data, offsets = arrays.flatten_bytes(texts)
        boundaries = self.word_offsets(data, offsets)
        words = arrays.to_binary_array(data, boundaries)
        parts = [pa.array([], pa.list_(pa.int32()))]
        for start, stop in arrays.iter_slices(boundaries, BATCH_BYTES):
            dict_encoded = words[start:stop].dictionary_encode()
            parts.append(
                self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
            )
        ids, token_offsets = arrays.flatten_lists(pa.concat_arrays(parts))
        return arrays.to_list_array(
            ids, token_offsets[np.searchsorted(boundaries, offsets)]
        )

    def decode(self, id_lists: arrays.ArrowColumn) -> pa.Array:
        """Decode each non-null list of token ids to text, including special tokens."""
        if not self.is_lossless:
            texts = (self.library.decode(ids, False) for ids in id_lists.to_pylist())
            return pa.array(texts, pa.string())
        ids, offsets = arrays.flatten_lists(id_lists)
        in_vocab = (ids >= 0) & (ids < self.size)
        data, byte_offsets = arrays.flatten_bytes(self.token_bytes.take(ids[in_vocab]))
        texts = arrays.to_binary_array(
            data, byte_offsets[arrays.lengths_to_offsets(in_vocab)[offsets]]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _ask(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = words.view(pa.string())
        is_plain = pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_plain &= (
            pc.binary_length(words).to_numpy() <= _MAX_PLAIN_WORD_LENGTH
        ) & self._by_word
        fallback_ids = [
            self._ask(w.decode(errors="replace"))
            for w in words.filter(~is_plain).to_pylist()
        ]
        indices = [np.flatnonzero(~is_plain)]
        parts = [pa.array(fallback_ids, pa.list_(pa.int32()))]
        if is_plain.any():
            texts = texts.filter(is_plain)
            texts = texts if self._keeps_space else pc.ascii_ltrim(texts, " ")
            texts = pc.utf8_lower(texts) if self._lowers else texts
            for word_indices, ids in self._merge(
                *arrays.flatten_bytes(texts), np.flatnonzero(is_plain)
            ):
                indices.append(word_indices)
                parts.append(
                    arrays.to_list_array(
                        ids.ravel(), np.arange(len(ids) + 1) * ids.shape[1]
                    )
                )
        return pa.concat_arrays(parts).take(
            arrays.stable_argsort(np.concatenate(indices))
        )

    def _merge(self, data: np.ndarray, offsets: np.ndarray, word_indices: np.ndarray):
        """Apply BPE merges to all words of the same length at once, longest first.

        Each merge shortens a word by one symbol, moving it into the next length group. For each
        length, yields the indices and the token id matrix of the words with no merges left.
        """
        lengths = np.diff(offsets)
        max_length = int(lengths.max())
        active_words = np.zeros(0, np.int64)
        symbols, ranks = np.zeros((2, 0, max_length), np.int32)
        for length in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == length)
            word_bytes = data[offsets[new_words, None] + np.arange(length)]
            new_symbols = self._inner[word_bytes]
            new_symbols[:, -1] = self._final[word_bytes[:, -1]]
            new_ranks = np.full(new_symbols.shape, _NO_MERGE, np.int32)
            new_ranks[:, :-1] = self._rank(new_symbols[:, :-1], new_symbols[:, 1:])
            active_words = np.concatenate([active_words, word_indices[new_words]])
            symbols, ranks = np.vstack([symbols, new_symbols]), np.vstack(
                [ranks, new_ranks]
            )

            best_pos = ranks.argmin(axis=1)
            best_rank = ranks.ravel()[np.arange(len(best_pos)) * length + best_pos]
            can_merge = best_rank != _NO_MERGE
            yield active_words[~can_merge], symbols[~can_merge]

            keep_mask = (np.arange(length) != best_pos[:, None] + 1) & can_merge[
                :, None
            ]
            active_words, best_pos = active_words[can_merge], best_pos[can_merge]
            symbols, ranks = symbols[keep_mask], ranks[keep_mask]
            flat_pos = np.arange(len(best_pos)) * (length - 1) + best_pos
            symbols[flat_pos], ranks[flat_pos] = (
                self._merged[best_rank[can_merge]],
                _NO_MERGE,
            )
            changed = np.concatenate(
                [flat_pos[best_pos > 0] - 1, flat_pos[best_pos < length - 2]]
            )
            ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
            symbols, ranks = (
                part.reshape(len(active_words), length - 1) for part in (symbols, ranks)
            )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            (left.astype(np.int64) * self.size + right).ravel()
        )
        return np.where(ranks < 0, _NO_MERGE, ranks).reshape(left.shape)

    def encode_with_end(
        self, texts: arrays.ArrowColumn, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text and append ``end_id``. Return little-endian uint32 ids and offsets."""
        ids, offsets = arrays.flatten_lists(self.encode(texts))
        terminated_ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
        return terminated_ids, offsets + np.arange(len(offsets))
