"""Token ids of many texts at once, tokenizing each different word once.

For vocabularies that lower-case texts and whose tokens never reach from one
run of letters, digit or run of symbols into the next.  Arrow splits some
megabytes of text into such runs and numbers the different ones; only these
are tokenized, and the ids of each text are put together from theirs.  Nothing
is remembered from one call to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Bytes of text worked on at once.
_BYTES_AT_ONCE = 4 << 20
#: A token of the vocabulary that separates words tokenized in one call.
_BREAK = "<|startoftext|>"
#: ASCII symbols but the apostrophe, as "it's" has tokens of its own.
_SYMBOLS = r"!-&(-/:-@\[-`{-~"
#: Between these, texts can be cut without changing their tokens.
_CUTS = (rf"([a-z0-9])([{_SYMBOLS}])", rf"([{_SYMBOLS}])([a-z0-9])")
#: Words that are one run. Only letters which stay one when lower-cased and normalized are listed; others take the long way.
_ONE_RUN = rf"^([a-zÀ-ÖØ-öø-ÿА-я一-鿿]+|[0-9]|[{_SYMBOLS}]+)$"
#: Texts not to be lower-cased here: names of special tokens count only as written, and an accent may join the small letter alone.
_AS_WRITTEN = r"<\||[A-Z]\p{M}"
#: The vocabulary writes each byte as a character; those without a visible one of their own are numbered from 256.
_BYTES = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173]) if b != 32}


def _gathered(pool: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen stretches of ``pool`` one after the other, and their own bounds; stretch k ends at ``bounds[k + 1]``."""
    lengths = np.diff(bounds)[chosen]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    places = np.repeat((bounds[chosen] - ends[:-1]).astype(np.int32), lengths)
    places += np.arange(ends[-1], dtype=np.int32)
    return pool[places], ends


class TextTokenizer:
    """Ids of texts by a ``tokenizers`` file, as 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.token_to_id(_BREAK)
        #: The same tokens for single runs that are lower-cased and written as the vocabulary writes them.
        self.of_runs = Tokenizer(self.tokenizer.model)
        self.of_runs.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        #: Whether a token ends a run.
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    @staticmethod
    def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and their bounds."""
        one_run = pc.match_substring_regex(words, _ONE_RUN).to_numpy(zero_copy_only=False)
        ascii_only = pc.string_is_ascii(words).to_numpy(zero_copy_only=False)
        groups = [np.flatnonzero(g) for g in (one_run & ascii_only, one_run & ~ascii_only, ~one_run)]
        ids, lengths = [np.empty(0, "<u4")], [np.zeros(1, np.int64)]
        for group in groups[:2]:
            runs = words.take(pa.array(group)).to_pylist()
            for at in range(0, len(runs), 100):
                written = " ".join(runs[at:at + 100])
                if not written.isascii():
                    written = written.lower().encode().decode("latin-1").translate(_BYTES)
                ids.append(self._encode(self.of_runs, written))
                lengths.append(np.diff(np.flatnonzero(self.ends[ids[-1]]), prepend=-1))
        others = words.take(pa.array(groups[2])).to_pylist()
        for at in range(0, len(others), 1000):
            found = self._encode(self.tokenizer, f" {_BREAK} ".join(others[at:at + 1000]))
            breaks = np.flatnonzero(found == self.separator)
            lengths.append(np.diff(breaks, prepend=-1, append=len(found)) - 1)
            ids.append(np.delete(found, breaks))
        order = np.empty(len(words), np.int64)
        order[np.concatenate(groups)] = np.arange(len(words))
        return _gathered(np.concatenate(ids), np.concatenate(lengths).cumsum(), order)

    def _ids_of_some(self, texts: pa.Array) -> list[np.ndarray]:
        special = np.flatnonzero(pc.match_substring_regex(texts, _AS_WRITTEN).to_numpy(zero_copy_only=False))
        cut = pc.ascii_lower(texts)
        for pattern in _CUTS:
            cut = pc.replace_substring_regex(cut, pattern, r"\1 \2")
        split = pc.ascii_split_whitespace(cut)
        words = split.flatten().dictionary_encode()
        flat, ends = _gathered(*self._word_ids(words.dictionary), words.indices.to_numpy())
        ends = ends[np.append(0, pc.list_value_length(split).to_numpy().cumsum())]
        found = [flat[low:high] for low, high in zip(ends, ends[1:])]
        for k in special:
            found[k] = self._encode(self.tokenizer, texts[int(k)].as_py())
        return found

    def ids_of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; none for NULL."""
        texts = pc.fill_null(texts, "")
        bytes_before = pc.binary_length(texts).to_numpy().cumsum(dtype=np.int64) // _BYTES_AT_ONCE
        starts = [0, *(np.flatnonzero(np.diff(bytes_before)) + 1).tolist(), len(texts)]
        for low, high in zip(starts, starts[1:]):
            if low < high:
                yield from self._ids_of_some(texts.slice(low, high - low))
