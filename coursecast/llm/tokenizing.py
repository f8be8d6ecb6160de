"""Pretrained tokenizers, loaded from vocabulary files and serialized to the executors."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. Possessive quantifiers give the same splits without backtracking.
_PRETOKENIZE_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
# The pattern above overflows the regex stack on a million consecutive whitespace characters, unless they end the text.
# Long texts are therefore split before the last character of a long run, which is already a pre-token boundary.
_MAX_SAFE_LENGTH = 200_000
_LONG_WHITESPACE_END_PATTERN = re.compile(
    r"(?=[^\S\x1c-\x1f][\S\x1c-\x1f])(?<=[^\S\x1c-\x1f]{64})"
)

Encoder = Callable[[str], list[int]]


def _load_tiktoken(content: bytes) -> tuple[Encoder, int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> list[int]:
        if len(text) <= _MAX_SAFE_LENGTH:
            return encoding.encode_ordinary(text)
        return [
            token
            for part in _LONG_WHITESPACE_END_PATTERN.split(text)
            for token in encoding.encode_ordinary(part)
        ]

    return encode, encoding.n_vocab


def _load_huggingface(content: bytes) -> tuple[Encoder, int]:
    import tokenizers

    model = tokenizers.Tokenizer.from_buffer(content)
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()
    return (
        lambda text: model.encode(text, add_special_tokens=False).ids,
        model.get_vocab_size(),
    )


def _load_sentencepiece(content: bytes) -> tuple[Encoder, int]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return model.encode, model.vocab_size()


# Loaders import lazily, so only the library for the chosen file format has to be installed.
_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}


@dataclass(frozen=True)
class Tokenizer:
    """A picklable tokenizer holding the bytes of a vocabulary file (1-2 MB). Each task builds its encoder lazily."""

    kind: str
    content: bytes

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> Tokenizer:
        """Read a ``.tiktoken``, ``.json`` or ``.model`` file. Default: ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
        if path.suffix not in _LOADERS:
            raise ValueError(
                f"A vocabulary file must end in one of {', '.join(_LOADERS)}: {path}"
            )
        return cls(path.suffix, path.read_bytes())

    def __reduce__(self) -> tuple:
        """Exclude the cached encoder when pickling."""
        return type(self), (self.kind, self.content)

    @cached_property
    def _loaded(self) -> tuple[Encoder, int]:
        return _LOADERS[self.kind](self.content)

    def encode(self, text: str | None) -> list[int]:
        """Return the token ids of ``text``, or an empty list if it is null.

        No special tokens are added, and special token strings in the input are encoded as ordinary text.
        """
        return self._loaded[0](text) if text else []

    @property
    def first_free_id(self) -> int:
        return self._loaded[1]
