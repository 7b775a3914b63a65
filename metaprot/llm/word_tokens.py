"""Token ids of whole texts by a public tokenizer, with each distinct word of a batch encoded once.

Words are split, told apart and put together again as Arrow and numpy columns; only the
distinct ones pass through the tokenizer, many at a time.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

if TYPE_CHECKING:
    import numpy as np
    import pyarrow as pa

VOCABULARY = "word_bpe_49k.json"
#: Words that are passed to the tokenizer as one text.
WORDS_AT_ONCE = 1000
#: Texts whose ids are put together at a time.
TEXTS_AT_ONCE = 200

#: Words that lower-casing and Unicode composition leave as they are, with marks that end them.
PLAIN_WORD = "^[a-zß-öø-ÿ]+[.,!?]*$"
END_MARKS = ".,!?"


def vocabulary_path(name: str = VOCABULARY) -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_encoder(spark: SparkSession, vocabulary: str | None = None) -> Callable[[list[bytes | None]], Iterator[bytes]]:
    """A function for Python workers: UTF-8 texts to ids as little-endian unsigned 32-bit integers.

    For vocabularies that lower-case, drop white space and end words at it, so that a text's
    ids are those of its words, one after the other. The file is read here and broadcast
    (under 2 MB).
    """
    with open(vocabulary or vocabulary_path(), encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast({"vocabulary": f.read()})

    def encode(texts: list[bytes | None]) -> Iterator[bytes]:
        import numpy as np
        import pyarrow as pa
        from pyarrow import compute as pc

        state = shared.value
        if "whole" not in state:
            state.update(_loaded(state["vocabulary"]))
        # Spark's strings are UTF-8 already. White space at either end leaves an empty word, which has no ids.
        column = pa.array([t or b"" for t in texts], pa.large_binary()).cast(pa.large_string(), safe=False)
        split = pc.ascii_split_whitespace(column)
        words = split.flatten().dictionary_encode()
        table, numbers, offsets = _encode_words(state, words.dictionary), words.indices.to_numpy(), np.asarray(split.offsets)
        offsets = offsets - offsets[0]
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            cut = offsets[i : i + TEXTS_AT_ONCE + 1]
            ids, sizes = _pick(*table, numbers[cut[0] : cut[-1]])
            bounds = np.r_[0, np.cumsum(sizes)][cut - cut[0]].tolist()
            yield from (ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:]))

    return encode


def _loaded(vocabulary: str) -> dict:
    import numpy as np

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    whole = Tokenizer.from_str(vocabulary)
    letters = Tokenizer(whole.model)
    letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    ends_word = np.zeros(whole.get_vocab_size(), bool)
    ends_word[[i for token, i in whole.get_vocab().items() if token.endswith(whole.model.end_of_word_suffix)]] = True
    return {"whole": whole, "letters": letters, "ends_word": ends_word}


def _pick(ids: np.ndarray, sizes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the entries ``numbers`` of a table, one after the other, and how many each has."""
    import numpy as np

    picked = sizes[numbers]
    # Each id of an entry lies as far from the entry's first one in the table as in the result.
    shift = (np.cumsum(sizes) - sizes)[numbers] - (np.cumsum(picked) - picked)
    return ids[np.repeat(shift, picked) + np.arange(picked.sum())], picked


def _encode_words(state: dict, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, one after the other, and how many each has.

    Words are lower-cased first if that cannot change their ids. Special tokens, which begin with
    ``<|``, are found by their exact case, and some capitals do not compose with a combining
    mark as their small letters do. Plain words skip the normalizer and splitter, which
    take most of the time for them: their letters and end marks are encoded apart.
    """
    import numpy as np
    from pyarrow import compute as pc

    safe = pc.and_(pc.string_is_ascii(words), pc.invert(pc.match_substring(words, "<|")))
    lowered = pc.if_else(safe, pc.ascii_lower(words), words).dictionary_encode()
    distinct = lowered.dictionary
    plain = pc.match_substring_regex(distinct, PLAIN_WORD)
    letters = pc.utf8_rtrim(distinct.filter(plain), characters=END_MARKS).dictionary_encode()
    marks = pc.replace_substring_regex(distinct.filter(plain), f"^[^{END_MARKS}]+", "").dictionary_encode()

    whole = [*marks.dictionary.to_pylist(), *distinct.filter(pc.invert(plain)).to_pylist()]
    others = [e.ids for e in state["whole"].encode_batch_fast(whole, add_special_tokens=False)]
    ids, sizes = _encode_letters(state, letters.dictionary.to_pylist())
    ids = np.r_[ids, np.fromiter(chain.from_iterable(others), "<u4")]
    sizes = np.r_[sizes, np.fromiter(map(len, others), np.int64, len(others)), 0]

    # Each distinct word has two parts in this table; the last entry, which has no ids, stands for a missing one.
    n_letters, is_plain = len(letters.dictionary), plain.to_numpy(zero_copy_only=False)
    parts = np.full((len(distinct), 2), len(sizes) - 1)
    parts[is_plain] = np.stack([letters.indices.to_numpy(), marks.indices.to_numpy() + n_letters], 1)
    parts[~is_plain, 0] = np.arange(n_letters + len(marks.dictionary), len(sizes) - 1)
    ids, sizes = _pick(ids, sizes, parts.ravel())
    return _pick(ids, sizes.reshape(-1, 2).sum(1), lowered.indices.to_numpy())


def _encode_letters(state: dict, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The same for words of letters alone. The last id of each tells that it ends a word."""
    import numpy as np

    texts = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
    encoded = state["letters"].encode_batch_fast(texts, is_pretokenized=True, add_special_tokens=False)
    ids = np.concatenate([np.empty(0, "<u4"), *(np.array(e.ids, "<u4") for e in encoded)])
    return ids, np.diff(np.flatnonzero(state["ends_word"][ids]), prepend=-1)
