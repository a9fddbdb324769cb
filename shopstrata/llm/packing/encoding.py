"""Encode text as token ids, with fast paths for tokenizers that process words independently.

Each fast path is enabled only if it matches the tokenizer's output on a sample that exercises it.
"""

import re
import string
import struct
from collections.abc import Callable, Sequence
from functools import lru_cache

from tokenizers import Tokenizer

ID_BYTES = 4
# Limits on entry count and word size for the per-worker token id cache.
MAX_CACHED_WORDS = 650_000
MAX_CACHED_WORD_BYTES = 32

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = re.sub(
    "['<]", "", string.punctuation
)  # ' and < can start a suffix or a special token
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")
# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_UNPRINTABLE = [
    code for code in range(256) if not chr(code).isprintable() or code == ord(" ")
]
_BYTE_TO_UNICODE = {code: 256 + i for i, code in enumerate(_UNPRINTABLE)}

_WHITESPACE_SAMPLE = b" It's  1, 2\n\nor\t3 ...\x0b\x0cof the\r\n"
_PLAIN_SAMPLE = [
    *_LETTERS,
    _LETTERS + _PUNCTUATION,
    *(f"Word{char}" for char in _PUNCTUATION),
]


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as unsigned little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def get_text_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text in `pack_ids` format, adding no special tokens.

    The encoder is cached for the lifetime of the worker.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model_tokenize = tokenizer.model.tokenize
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]

    def encode_full(text: bytes) -> bytes:
        return pack_ids(tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    def encode_fast(word: bytes) -> bytes:
        """Encode Latin letters and any trailing punctuation directly with the model.

        Such words need no normalization or pre-tokenization, which are the most expensive steps.
        """
        match = _PLAIN_WORD_PATTERN.fullmatch(word.decode())
        if not match:
            return encode_full(word)
        letters = match[1].lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        return pack_ids(
            [token.id for token in model_tokenize(letters) + model_tokenize(match[2])]
        )

    if b"".join(map(encode_full, _WHITESPACE_SAMPLE.split())) != encode_full(
        _WHITESPACE_SAMPLE
    ):
        return encode_full
    fast_path_matches = all(
        encode_fast(word.encode()) == encode_full(word.encode())
        for word in _PLAIN_SAMPLE
    )
    word_cache = _WordCache(
        encode_fast
        if fast_path_matches and all("<" in token for token in added_tokens)
        else encode_full
    )
    return lambda text: b"".join(map(word_cache.__getitem__, text.split()))


class _WordCache(dict):
    """Bounded cache of token ids by word. It never evicts, since frequent words appear early."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        self._encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word)
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids
