"""A common interface for `sentencepiece` and `tokenizers` tokenizer files.

A vocabulary stores its file's bytes and parses them lazily, so it can be serialized to executors
that do not have the file.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import sentencepiece
import tiktoken
import tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern for byte-level BPE. The group separates the common cases from the
# lookahead, which needs a slower regex engine.
_BYTE_LEVEL_SPLIT = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that byte-level vocabularies map to their own code point. The rest map to U+0100 onward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Upper bound on the characters of context that any normalization rule or contraction needs.
_CONTEXT_CHARS = 16


class EncodedText(NamedTuple):
    """Each token's end offset in characters, and whether the boundary after it is stable.

    A boundary is stable if the tokens on either side of it do not depend on text further away
    than the vocabulary's `margin` on the other side.
    """

    ends: list[int]
    is_stable_after: Callable[[int], bool]


class Vocabulary(ABC):
    """Encodes text like the underlying library, without BOS/EOS tokens, truncation or padding."""

    margin = _CONTEXT_CHARS

    def __init__(self, content: bytes) -> None:
        self._content = content

    def __getstate__(self) -> dict:
        return {"_content": self._content}

    @abstractmethod
    def ids(self, text: str) -> Sequence[int]:
        """Return the token ids of `text`."""

    @abstractmethod
    def encode_with_offsets(self, text: str) -> EncodedText:
        """Tokenize `text` and return its token end offsets and boundary stability check."""


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a `.model` or `.json` file from `directory`, which defaults to `$TOKENIZER_DIR`."""
    path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
    class_by_suffix = {".model": SentencePieceVocabulary, ".json": JsonVocabulary}
    if path.suffix not in class_by_suffix:
        raise ValueError(f"{path} is neither a .model nor a .json tokenizer file.")
    return class_by_suffix[path.suffix](path.read_bytes())


class SentencePieceVocabulary(Vocabulary):
    """A vocabulary backed by a SentencePiece model.

    A boundary is stable if the two characters around it are not adjacent in any piece. No token can
    then span it, so BPE merges and the Viterbi path are independent on either side.
    """

    def ids(self, text: str) -> Sequence[int]:
        return self._processor.encode(text)

    def encode_with_offsets(self, text: str) -> EncodedText:
        tokens = self._processor.encode_as_offset_mapping(text)
        ids = tokens["ids"]
        pieces = tokens["pieces"]
        offsets = tokens["offsets"]

        def is_stable_after(index: int) -> bool:
            start, end = offsets[index]
            is_byte = self._processor.is_byte
            left_char = text[end - 1] if is_byte(ids[index]) else pieces[index][-1]
            right_char = text[end] if is_byte(ids[index + 1]) else pieces[index + 1][0]
            return start < end and (left_char, right_char) not in self._neighbours

        return EncodedText([end for _, end in offsets], is_stable_after)

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _neighbours(self) -> set[tuple[str, str]]:
        model = self._processor
        piece_ids = (
            i
            for i in range(len(model))
            if not (model.is_byte(i) or model.is_control(i))
        )
        return {pair for i in piece_ids for pair in pairwise(model.id_to_piece(i))}


class JsonVocabulary(Vocabulary):
    """A vocabulary backed by a `tokenizers` JSON file.

    A boundary is stable if the pre-tokenizer starts a new word there, since words are encoded
    independently and the search for the next word uses no lookbehind.
    """

    @cached_property
    def margin(self) -> int:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return _CONTEXT_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def ids(self, text: str) -> Sequence[int]:
        if self._byte_pair_encoder is not None:
            try:
                return self._byte_pair_encoder.encode_to_numpy(
                    text, allowed_special="all"
                )
            except ValueError:
                # tiktoken's regex engine fails on about a million whitespace characters in a row.
                pass
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode_with_offsets(self, text: str) -> EncodedText:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        ends = [end for _, end in encoding.offsets]
        return EncodedText(ends, lambda index: word_ids[index] != word_ids[index + 1])

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _byte_pair_encoder(self) -> tiktoken.Encoding | None:
        """A tiktoken encoder for plain byte-level BPE (same ids, 8x as fast), otherwise None."""
        spec = json.loads(self._content)
        if not _is_plain_byte_level_bpe(spec):
            return None
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        unprintable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        codepoint_to_byte = dict(enumerate(unprintable_bytes, start=0x100))
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )


def _is_plain_byte_level_bpe(spec: dict) -> bool:
    """Return whether `spec` is byte-level BPE with no extra options and merges in id order."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t.get(flag)
            for t in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        len(spec["added_tokens"]) > 1,
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return False
    merge_ids = [
        model["vocab"].get("".join(merge).replace(" ", "")) for merge in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in spec["added_tokens"]
    }
    return merge_ids == list(range(256, len(regular_tokens)))
