"""Token ids of whole texts, from a ``tokenizers`` file."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sized
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# A worker keeps the tokens of one to two times so many recent words, none longer than this.
CACHED_WORDS = 1 << 18
CACHED_LENGTH = 64
# Texts are encoded together until they hold so many characters.
GROUP_CHARACTERS = 1 << 22


def groups(items: Iterable[Sized], size: int) -> Iterator[list]:
    """The items in groups, each ended once its items are ``size`` long together."""
    group, total = [], 0
    for item in items:
        group.append(item)
        total += len(item)
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group


class TextEncoder:
    """Encodes whole texts; what it returns equals the tokenizer's own output.

    A byte-level tokenizer never joins characters across a space or line break
    that follows a word, so a word with the white space before it always has
    the same tokens: each is encoded once and then looked up. Texts with other
    white space beside a space or with a special token's string, and all other
    tokenizers, take the plain way.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        split = self.tokenizer.pre_tokenizer
        self.by_word = (isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex
                        and not split.add_prefix_space and self.tokenizer.normalizer is None
                        and not any(" " in token or "\n" in token for token in self.special))
        # Whether an id's token starts with a space, which this vocabulary writes as U+0120.
        self.opens = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, dtype=bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.opens[i] = token.startswith("Ġ")
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(made.ids, dtype="<u4")
                for made in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _separable(self, word: str) -> bool:
        """Whether the word's tokens are the same in every text."""
        return bool(word) and not word[-1].isspace() and not any(token in word for token in self.special)

    def _new_words(self, words: list[str]) -> dict[str, bytes]:
        """The tokens of each separable word after a space, or of the line breaks that start it."""
        broken = [word for word in words if word[:1] == "\n" and self._separable(word)]
        found = {word: ids.tobytes() for word, ids in zip(broken, self._plain(broken))}
        spaced = [word for word in words if word[:1] != "\n"]
        text = " " + " ".join(spaced)
        # Word by word only if some word is empty, or holds white space or a special token.
        if len(text.split()) != len(spaced) or any(token in text for token in self.special):
            spaced = [word for word in spaced if self._separable(word) and not word[0].isspace()]
            text = " " + " ".join(spaced)
        if spaced:
            made = self._plain([text])[0]
            ends = [*(4 * np.flatnonzero(self.opens[made])[1:]).tolist(), 4 * len(made)]
            made = made.tobytes()
            found.update(zip(spaced, map(made.__getitem__, map(slice, [0, *ends], ends))))
        return found

    def _words(self, words: list[str]) -> list[bytes]:
        """The tokens of each word; none if they depend on the text around it."""
        parts = list(map(self.recent.get, words))
        missing = [i for i, part in enumerate(parts) if part is None]
        unseen = list(map(words.__getitem__, missing))
        found = dict(zip(unseen, map(self.older.get, unseen)))
        found.update(self._new_words([word for word, part in found.items() if part is None]))
        for i, part in zip(missing, map(found.__getitem__, unseen)):
            parts[i] = part or b""
        for word in [word for word in unseen if len(word) > CACHED_LENGTH]:
            del found[word]
        if len(self.recent) > CACHED_WORDS:
            self.older, self.recent = self.recent, {}
        self.recent.update(found)
        return parts

    def _group(self, texts: list[str]) -> list[np.ndarray]:
        if not texts or not self.by_word:
            return self._plain(texts)
        column = pa.array(texts, pa.large_string())
        # A line break right after a word starts the next one.
        split = pc.split_pattern(pc.replace_substring_regex(column, r"([^\s])\n", "\\1 \n"), " ")
        words = split.flatten().dictionary_encode()
        distinct, index = words.dictionary.to_numpy(False), words.indices.to_numpy().astype(np.int64)
        starts = split.offsets.to_numpy()[:-1]
        # No white space precedes a text's first word, so it is encoded by itself.
        alone = [word if self._separable(word) else "" for word in distinct[index[starts]]]
        index[starts] = len(distinct) + np.arange(len(texts))
        later = np.flatnonzero(np.bincount(index, minlength=len(distinct))[:len(distinct)])
        parts = np.full(len(distinct), b"", dtype=object)
        parts[later] = self._words(distinct[later].tolist())
        parts = [*parts, *(ids.tobytes() for ids in self._plain(alone))]

        pool, sizes = np.frombuffer(b"".join(parts), dtype="<u4"), np.array(list(map(len, parts))) // 4
        places, lengths = (np.cumsum(sizes) - sizes)[index], sizes[index]
        ends = np.cumsum(lengths)
        # 32-bit places do: a group holds less than 2^31 tokens.
        ids = pool[np.repeat((places - ends + lengths).astype(np.int32), lengths) + np.arange(ends[-1], dtype=np.int32)]
        found = np.split(ids, ends[starts[1:] - 1])
        # A space before a line break belongs to it, not to the next word.
        whole = np.logical_or.reduceat(lengths == 0, starts) | pc.match_substring(column, " \n").to_numpy(False)
        for i in np.flatnonzero(whole):
            found[i] = self._plain([texts[i]])[0]
        return found

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The token ids of each text; none for a null text."""
        return [ids for group in groups((text or "" for text in texts), GROUP_CHARACTERS) for ids in self._group(group)]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for this file, kept from task to task."""
    return TextEncoder(path)
