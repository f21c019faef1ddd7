"""Byte-level BPE tokenizers from rank files, with control tokens."""

from __future__ import annotations

import base64
import sys

import regex
import tiktoken
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How this family of tokenizers splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END_OF_TEXT = "<|endoftext|>"

# Longer runs of blanks overflow the stack of the pattern matcher.
_LONG_BLANKS = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class ByteTokenizer:
    """Token ids of texts, and texts of token ids.

    The names of control tokens stand for these tokens wherever they occur in a text. Their ids follow
    those of the rank file in the order given."""

    def __init__(self, ranks: bytes, controls: tuple[str, ...] = (END_OF_TEXT,)):
        """``ranks`` is the content of a rank file: per line a base64 token and its id."""
        known = {base64.b64decode(t): int(i) for t, i in (line.split() for line in ranks.splitlines() if line)}
        self.controls = {name: len(known) + k for k, name in enumerate(controls)}
        self._control = regex.compile("(" + "|".join(map(regex.escape, controls)) + ")")
        self._plain = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens=self.controls)
        self._blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=known, special_tokens={})

    def token_bytes(self) -> list[bytes]:
        """The bytes of every token, by id."""
        return [self._plain.decode_single_token_bytes(i) for i in range(self._plain.n_vocab)]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for k, part in enumerate(self._control.split(text)):
            if k % 2:
                ids.append(self.controls[part])
            elif len(part) < 10_000:
                ids += self._plain.encode_ordinary(part)
            else:
                at = 0
                for run in _LONG_BLANKS.finditer(part):
                    # The last blank before a word is split off with that word.
                    end = run.end() - (run.end() < len(part))
                    ids += self._plain.encode_ordinary(part[at : run.start()]) + self._blanks.encode_ordinary(part[run.start() : end])
                    at = end
                ids += self._plain.encode_ordinary(part[at:])
        return ids
