"""Tokenize batches of texts with a ``tokenizers`` file, running its model only once per distinct word."""

import codecs
import json
import re
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clinicatlas.llm.batches import from_binary, to_binary

# Approximate size limit for an encoder's cache of words and their token ids.
_MEMORY_BYTES = 32 * 2**20
_WORDS_PER_BATCH = 2048
# A space followed by Latin letters in UTF-8, which a byte-level pre-tokenizer does not split.
_SINGLE_PRETOKEN = re.compile(rb" (?:[A-Za-z]++|\xc3[^\x97\xb7]|[\xc4-\xc8].)++")
# Byte-level models map printable bytes to themselves, and all others to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CHAR = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def _byte_mask(characters: str) -> np.ndarray:
    """Return a mask of the byte values that end the UTF-8 encoding of any of ``characters``."""
    return np.isin(np.arange(256), [character.encode()[-1] for character in characters])


_LETTER_MASK = _byte_mask(string.ascii_letters)
_WHITESPACE_END_MASK = _byte_mask(
    "\N{MONGOLIAN VOWEL SEPARATOR}"
    + "".join(filter(str.isspace, map(chr, range(0x3001))))
)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which a byte-level pre-tokenizer always splits, regardless of context."""
    is_letter = _LETTER_MASK[data]
    is_space = data == ord(" ")
    starts = np.zeros(len(data), bool)
    starts[1:] = (is_space | (data == ord("\n")))[1:] & ~_WHITESPACE_END_MASK[data[:-1]]
    starts[1:] |= ((data == ord(".")) | (data == ord(",")))[1:] & is_letter[:-1]
    starts[:-1] |= is_space[:-1] & is_letter[1:]
    return starts


def supports_wordwise_encoding(tokenizer_json: str) -> bool:
    """Return whether encoding a text word by word produces the same token ids as encoding it whole."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens_safe = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"][0].isalpha()
        or any(
            character.isspace() or character in ".," for character in token["content"]
        )
        for token in config.get("added_tokens", [])
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return bool(
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and added_tokens_safe
    )


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(
        self, tokenizer_json: str, by_word: bool, specials_as_text: bool = False
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._model = self._tokenizer.model
        self._by_word = by_word
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _encode_word(self, word: bytes) -> list[int]:
        """Encode one word. Most words can go directly to the model, which is twice as fast as the full tokenizer."""
        if self._by_word and _SINGLE_PRETOKEN.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(
                    codecs.charmap_decode(word, "strict", _BYTE_TO_CHAR)[0]
                )
            ]
        return self._tokenizer.encode(word.decode(), add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. ``texts`` must not contain nulls."""
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        data, offsets = from_binary(texts, np.uint8)
        is_boundary = np.append(_word_starts(data) & self._by_word, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, to_binary(data, word_offsets)]
        ).dictionary_encode()
        self._words, id_batches = encoded.dictionary, [self._ids]
        for start in range(num_cached, len(self._words), _WORDS_PER_BATCH):
            words = self._words.slice(start, _WORDS_PER_BATCH).to_numpy(
                zero_copy_only=False
            )
            id_batches.append(
                pa.array([self._encode_word(word) for word in words], self._ids.type)
            )
        self._ids = pa.concat_arrays(id_batches)
        ids = self._ids.take(encoded.indices[num_cached:])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            word_offsets.searchsorted(offsets)
        ].astype(np.int64)
