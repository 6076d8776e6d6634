"""Token ids and counts of texts, merging only what is not a whole vocabulary entry.

Byte-pair encoders first split a text into pre-tokens and then merge each one on its own,
so a pre-token has the same ids wherever it stands, and so has a blank-separated word.
`WordEncoder` keeps the results of words and pre-tokens, and hands only unknown pre-tokens
to the tokenizer's merge step. Texts for which its splitting could differ from the
library's (characters beyond ASCII and Latin-1 letters, runs of blanks before a word,
spelled-out special tokens) go to the library whole.
"""

from __future__ import annotations

import re

from tokenizers import Tokenizer

#: Pre-token patterns of the two supported tokenizers, exact for ASCII and Latin-1 letters.
KEEPS_BLANKS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
DROPS_BLANKS = r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+"

_ODD = re.compile(r"[^\t\n\r\x20-\x7e\xc0-\xd6\xd8-\xf6\xf8-\xff]|  ")
#: Words, and parts of words, that an encoder remembers: some 100 MB in all.
_MOST_KEPT = 200_000


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 characters as themselves and other bytes as U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(0x100 + i) for i, b in enumerate(others)}


_LETTERS = _byte_letters()


def as_byte_letters(text: str) -> str:
    return text.encode().decode("latin-1").translate(_LETTERS)


def prove_whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary entries that the whole encoder, given their text alone, returns as exactly their own id."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ids = [i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token not in special]
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(text for text, i, e in zip(texts, ids, found) if text and e.ids == [i])


class WordEncoder(dict):
    """Maps blank-separated words of a text to the sum of `value(ids)` over their pre-tokens.

    `value` returns something that can be joined by `join`: counts or id bytes. `whole`
    maps pre-tokens that are known without merging.
    """

    def __init__(self, tokenizer: Tokenizer, value, join, whole: dict | None = None, keeps_blanks: bool = True):
        super().__init__()
        self.tokenizer, self.value, self.join, self.keeps_blanks = tokenizer, value, join, keeps_blanks
        self.pretokens = dict(whole or {})
        self.most_pretokens = len(self.pretokens) + _MOST_KEPT
        self.find = re.compile(KEEPS_BLANKS if keeps_blanks else DROPS_BLANKS).findall
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def _merged(self, text: str):
        return self.value([t.id for t in self.tokenizer.model.tokenize(as_byte_letters(text))])

    def _pretoken(self, text: str):
        found = self.pretokens.get(text)
        if found is None:
            found = self._merged(text)
            if len(self.pretokens) < self.most_pretokens:
                self.pretokens[text] = found
        return found

    def _word(self, text: str):
        parts = self.find(text)
        if len(parts) == 1:  # the word itself is kept, so its only pre-token need not be
            found = self.pretokens.get(parts[0])
            return self._merged(parts[0]) if found is None else found
        return self.join(map(self._pretoken, parts))

    def __missing__(self, word: str):
        found = self._word(" " + word if self.keeps_blanks else word)
        if len(self) < _MOST_KEPT:
            self[word] = found
        return found

    def encode(self, text: str):
        """The joined values of all tokens of a text, as the tokenizer library has them by default."""
        if _ODD.search(text) or any(s in text for s in self.special):
            return self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if not self.keeps_blanks:
            return self.join(map(self.__getitem__, text.lower().split()))
        first, *rest = text.split(" ")
        return self.join([self._word(first), *map(self.__getitem__, rest)])
