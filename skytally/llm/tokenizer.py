"""A byte-level BPE tokenizer that encodes texts in batches."""

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from skytally.llm.arrays import sizes_to_offsets
from skytally.llm.words import strings_to_buffer, strings_from_buffer

# GPT-2 pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DEFAULT_VOCAB_FILE = "byte_bpe_50k.tiktoken"

# Cannot occur inside a fragment, because texts are split wherever a space follows a visible ASCII character.
_SEPARATOR = "| |"


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer. ``ranks`` holds the contents of a tiktoken rank file, so executors need no file access."""

    ranks: bytes

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a rank file, defaulting to the English vocabulary in ``TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCAB_FILE)
            ).read_bytes()
        )

    @property
    def end_id(self) -> int:
        """The end-of-text token id, which is the first id not used by the vocabulary."""
        return len(self.ranks.split()) // 2

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        fields = self.ranks.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: self.end_id},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets.

        The result matches encoding each text separately. No token spans a visible character and a following
        space, so texts are split at those boundaries and each distinct fragment is encoded only once.
        """
        data, offsets = strings_to_buffer(texts)
        codes = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (codes[1:] == ord(" ")) & (codes[:-1] > ord(" ")) & (codes[:-1] <= ord("~"))
        )
        is_boundary[offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = strings_from_buffer(data, fragment_offsets).dictionary_encode()

        joined = _SEPARATOR.join(
            [*fragments.dictionary.to_numpy(zero_copy_only=False), ""]
        )
        ids = self.encoding.encode_to_numpy(joined, allowed_special="all").view(
            np.int32
        )
        ends = np.flatnonzero(ids == self.end_id)
        encoded = pa.LargeListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )
        encoded = encoded.take(fragments.indices)

        bounds = encoded.offsets.to_numpy()[np.searchsorted(fragment_offsets, offsets)]
        return np.insert(
            encoded.values.to_numpy(), bounds[1:], self.end_id
        ), sizes_to_offsets(np.diff(bounds) + 1)
