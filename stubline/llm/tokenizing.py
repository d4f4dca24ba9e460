"""Batch tokenization with a ``tokenizers`` vocabulary, caching the token ids of distinct words."""

import os
import string
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stubline.llm.batches import lengths_to_offsets, spread

_CACHE_BYTES = 24 << 20
_MAX_PIECES_PER_BATCH = 1024

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def read_vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Read a tokenizer file's JSON text from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _build_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table where ``256 * a + b`` marks a safe split between bytes ``a`` and ``b``.

    A split is safe if it cannot change the token ids. Byte-level pre-tokenization always splits
    before a word's leading space, between a letter and punctuation, and between a visible character
    and a newline. No split is assumed safe for other tokenizers, so they receive whole texts.
    """
    table = np.zeros((256, 256), bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_supported = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    is_context_sensitive = any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    )
    if is_supported and tokenizer.normalizer is None and not is_context_sensitive:
        table[:, ord(" ")] = True
        table[0x21:0x7F, ord("\n")] = True
        table[
            np.ix_([*string.ascii_letters.encode()], [*string.punctuation.encode()])
        ] = True
        for token in added_tokens:
            token_bytes = [*token.content.encode()]
            table[token_bytes[:-1], token_bytes[1:]] = False
    return table.ravel()


class Encoder:
    """Caching encoder with the same ids as ``tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split into pieces at pre-tokenization boundaries and looked up in a bounded cache.
    Only cache misses are sent to the tokenizer.
    """

    def __init__(self, vocabulary: str):
        # Disable tokenizer parallelism because Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _build_split_table(self._tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._pieces = pa.chunked_array([], pa.large_string())
        self._ids, self._sizes = np.empty(0, np.uint32), np.empty(0, np.int32)

    def _remember(self, pieces: pa.Array) -> None:
        ids, lengths = [self._ids], [self._sizes]
        for start in range(0, len(pieces), _MAX_PIECES_PER_BATCH):
            texts = (
                pieces[start : start + _MAX_PIECES_PER_BATCH]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            lengths.append(np.fromiter(map(len, batch_ids), np.int32))
        self._ids, self._sizes = np.concatenate(ids), np.concatenate(lengths)
        self._pieces = pa.chunked_array([*self._pieces.chunks, pieces])

    def _places(self, unique_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses."""
        if self._pieces.nbytes > _CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._pieces, value_set=unique_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            self._remember(unique_pieces.take(misses))
        return cache_indices

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 ``texts`` and return the concatenated token ids and per-text offsets."""
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(joined + b" ", np.uint8)
        split_mask = np.append(
            False, self._cuts.take((data[:-1].astype(np.uint16) << 8) | data[1:])
        )
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        split_mask[spaces[np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]] = False
        # A text's last byte is never a word's leading space, regardless of the next text.
        split_mask[text_offsets - 1] = False
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)

        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(joined)]
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(split_offsets) - 1, buffers
        )
        pieces = pieces.dictionary_encode()
        cache_indices = self._places(pieces.dictionary)
        dict_indices = pieces.indices.to_numpy()
        starts = lengths_to_offsets(self._sizes)[cache_indices][dict_indices]
        lengths = self._sizes[cache_indices][dict_indices]
        return (
            self._ids[spread(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(split_offsets, text_offsets)],
        )
