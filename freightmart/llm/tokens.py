"""Encode text as token ids with a pretrained tokenizer."""

import os
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from freightmart.llm.batches import Words, lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")
_ID_LIST_TYPE = pa.list_(pa.uint32())
# Maximum number of words in a worker's token id cache; each entry takes about 130 bytes.
MAX_REMEMBERED_WORDS = 500_000
# Number of texts per tokenizer call. Its encodings use far more memory than the ids alone.
_BATCH_TEXTS = 256
# Trailing punctuation characters, and the Latin letters that remain letters when lowercased.
_PUNCTUATION = '.,;:!?")*#$%&'
_LETTERS = "".join(
    letter for letter in map(chr, range(0x250)) if letter.lower().isalpha()
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(folder, name))


class Encoder:
    """Encoder for any `tokenizers` file, which is read on the driver and sent to the workers."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            (
                encoding.ids
                for batch in _iter_batches(texts)
                for encoding in encode(batch)
            ),
            _ID_LIST_TYPE,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)


class WordEncoder(Encoder):
    """Caching encoder for BPE tokenizers with an end-of-word suffix.

    Produces the same ids as `Encoder`, several times faster. The tokenizer must drop whitespace
    and treat each run of letters as a word. A text's ids are then the concatenated ids of its
    words and their trailing punctuation, so a repeated word only needs to be encoded once.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self._places: dict[bytes, int] = {}
        self._remembered = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts)
        segments = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
        segment_ids = self._encode_remembering(segments.dictionary).take(
            segments.indices
        )
        vocabulary_ids = pa.ListArray.from_arrays(
            segment_ids.offsets[::2], segment_ids.values
        )
        word_ids = vocabulary_ids.take(words.codes)
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(words.bounds), word_ids.values
        )

    def _encode_remembering(self, words: pa.Array) -> pa.ListArray:
        keys = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        indices = np.fromiter(
            map(self._places.get, keys, repeat(-1)), np.int64, len(keys)
        )
        misses = np.flatnonzero(indices < 0)
        cache_size = len(self._places)
        indices[misses] = cache_size + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._remembered, self._encode_words(words.take(misses))]
        )
        # Frequent words tend to appear early, so cache the first words seen and never evict.
        self._places.update(zip(keys[misses], range(cache_size, MAX_REMEMBERED_WORDS)))
        self._remembered = ids[:MAX_REMEMBERED_WORDS]
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, passing purely Latin ones directly to the model at a third of the cost."""
        is_latin = pc.and_(
            pc.not_equal(words, ""), pc.equal(pc.utf8_rtrim(words, _LETTERS), "")
        )
        model, translation_table, is_word_end = self._bare_model
        lines = [
            " ".join(batch).translate(translation_table)
            for batch in _iter_batches(words.filter(is_latin))
        ]
        encoded = (model.encode_batch_fast([line])[0].ids for line in lines)
        ids = pa.array(encoded, _ID_LIST_TYPE).values
        end_offsets = np.flatnonzero(is_word_end[ids.to_numpy()]) + 1
        latin_ids = pa.ListArray.from_arrays(np.concatenate([[0], end_offsets]), ids)
        other_ids = super().encode(words.filter(pc.invert(is_latin)))
        return pa.concat_arrays([other_ids, latin_ids]).take(
            pc.sort_indices(pc.sort_indices(is_latin))
        )

    @cached_property
    def _bare_model(self) -> tuple[Tokenizer, dict[int, str], np.ndarray]:
        """Return a model-only tokenizer, a translation table and an end-of-word token mask.

        The table maps each letter to its normalized, pre-tokenized form.
        """
        tokenizer = self._tokenizer
        if not (suffix := getattr(tokenizer.model, "end_of_word_suffix", None)):
            raise ValueError(
                "This tokenizer does not mark the ends of words; use Encoder."
            )
        bare_tokenizer = Tokenizer(tokenizer.model)
        bare_tokenizer.pre_tokenizer = WhitespaceSplit()
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        translation_table = {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
        }
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        return (
            bare_tokenizer,
            translation_table,
            np.array([token.endswith(suffix) for token in tokens]),
        )


def _iter_batches(texts: pa.Array) -> Iterator[list[str]]:
    text_list = texts.fill_null("").to_numpy(zero_copy_only=False).tolist()
    return (
        text_list[start : start + _BATCH_TEXTS]
        for start in range(0, len(text_list), _BATCH_TEXTS)
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two segments: its stem and its trailing punctuation.

    If the stem does not end in a Latin letter, return the whole word and an empty segment.
    """
    # Copy the array so that it starts at offset 0 of its data buffer, which the segments reuse.
    words = pa.concat_arrays([words.cast(pa.string())])
    stems = pc.utf8_rtrim(words, _PUNCTUATION)
    ends_in_letter = pc.is_in(
        pc.utf8_slice_codeunits(stems, -1), pa.array(list(_LETTERS))
    )
    offsets = np.repeat(lengths_to_offsets(pc.binary_length(words).to_numpy()), 2)[
        :-1
    ].astype(np.int32)
    offsets[1::2] += pc.binary_length(
        pc.if_else(ends_in_letter, stems, words)
    ).to_numpy()
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), words.buffers()[2]
    )
