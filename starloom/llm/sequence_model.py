"""A linear-chain conditional random field over word shapes, trained and decoded with numpy."""

from __future__ import annotations

import re

import numpy as np

from starloom.llm.hashing import range_hashes, word_hashes

LABELS = ("other", "cue", "link", "credential")
_MARKS = {"<c>": 1, "<l>": 2, "<s>": 3}
#: A word is a cue by its last part, so `DB_PASSWORD` and `x-api-key` are too.
_CUES = (
    "token password passwd passphrase secret key pwd apikey secretkey accesskey privatekey accesstoken authtoken clientsecret"
).split()
_LINKS = ("=", ":", ":=", "=>", "is")

#: Sizes of the feature groups: length, digits in it, kind of word, how a cue before it leads to it.
LENGTHS, DIGITS, KINDS, LEADS = 6, 5, 5, 5
FEATURES = LENGTHS + DIGITS + KINDS + LEADS
NEVER = -1e4

_CLASSES = np.zeros(256, np.int64)  # 1: digit, 1 << 32: letter
_CLASSES[48:58] = 1
_CLASSES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1 << 32

_QUOTES = b"\"'`"
_PARTS = np.full(256, 2, np.int8)  # 0: between words, 1: sign that links words, 2: other
_PARTS[[9, 10, 11, 12, 13, 32, *_QUOTES]] = 0
_PARTS[[*b":=>"]] = 1

_BLANK = re.compile(rb"[\t-\r ]")
#: What ends an unquoted value: a blank, or a separator before the next name with a value.
_END = re.compile(rb"[\t-\r ]|[;,&][\"']?[\w.-]++[\"']?[=:]")


def _known(words: list[str] | tuple[str, ...]) -> np.ndarray:
    return np.sort(word_hashes([w.encode() for w in words])[0])


CUE_HASHES, LINK_HASHES = _known(_CUES), _known(_LINKS)


def word_shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, cue: np.ndarray, link: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """Feature numbers of each word, one for each group."""
    sums = np.concatenate(([0], np.cumsum(_CLASSES[data])))
    counts = sums[ends] - sums[starts]
    digits, letters = counts & 0xFFFFFFFF, counts >> 32
    length = ends - starts
    share = np.where(digits == 0, 0, np.where(digits == length, 4, 1 + np.minimum(2, 4 * digits // length)))
    kind = np.where(cue, 1, np.where(link, 2, np.where((digits > 0) & (letters > 0), 3, np.where(digits > 0, 4, 0))))
    size = np.searchsorted([4, 8, 12, 20, 36], length, side="right")
    return np.stack([size, LENGTHS + share, LENGTHS + DIGITS + kind, LENGTHS + DIGITS + KINDS + lead])


def _emissions(weights: np.ndarray, features: np.ndarray, possible: np.ndarray) -> np.ndarray:
    scores = weights[features].sum(axis=0)
    scores[~possible, 1:] = NEVER
    scores[features[-1] == FEATURES - LEADS, LABELS.index("credential")] = NEVER  # nothing leads to it
    return scores


class SequenceModel:
    def __init__(self, weights: np.ndarray, transitions: np.ndarray):
        self.weights, self.transitions = weights, transitions

    @classmethod
    def trained(cls, examples: str, steps: int = 400, rate: float = 0.1, decay: float = 2e-3) -> SequenceModel:
        """Maximise the penalised conditional likelihood of marked lines by gradient steps of adaptive size."""
        lines = []
        for line in examples.strip().splitlines():
            text, marks = b"", []
            for part in re.split("(<[cls]>)", line):
                if part in _MARKS:
                    marks.append((len(text), _MARKS[part]))
                else:
                    text += part.encode()
            _, starts, _, _, features, possible = _words_of([text])
            labels = np.zeros(len(starts), np.int64)
            for at, label in marks:
                labels[np.searchsorted(starts, at)] = label
            lines.append((features, possible, labels))
        n = len(LABELS)
        both = np.zeros(FEATURES * n + n * n)
        first, second = np.zeros_like(both), np.zeros_like(both)
        for step in range(1, steps + 1):
            weights, moves = both[: FEATURES * n].reshape(-1, n), both[FEATURES * n :].reshape(n, n)
            slope_w, slope_m = -decay * weights, -decay * moves
            for features, possible, labels in lines:
                scores = _emissions(weights, features, possible)
                ahead, back = scores.copy(), np.zeros_like(scores)
                for t in range(1, len(scores)):
                    ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + moves, axis=0)
                for t in range(len(scores) - 2, -1, -1):
                    back[t] = np.logaddexp.reduce(moves + scores[t + 1] + back[t + 1], axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                error = np.eye(n)[labels] - np.exp(ahead + back - total)
                for group in features:
                    np.add.at(slope_w, group, error / len(lines))
                pairs = np.exp(ahead[:-1, :, None] + moves + (scores + back)[1:, None, :] - total).sum(axis=0)
                np.add.at(pairs, (labels[:-1], labels[1:]), -1)
                slope_m -= pairs / len(lines)
            slope = np.concatenate((slope_w.ravel(), slope_m.ravel()))
            first = 0.9 * first + 0.1 * slope
            second = 0.99 * second + 0.01 * slope**2
            both = both + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        return cls(both[: FEATURES * n].reshape(-1, n), both[FEATURES * n :].reshape(n, n))

    def decode(self, features: np.ndarray, possible: np.ndarray, first_words: np.ndarray) -> np.ndarray:
        """Viterbi labels of all words. `first_words` marks where texts begin.

        A word that can only be `other` separates what stands before and after it, so each run of
        other words, with that fixed neighbour on either side, is decoded on its own: all runs at once.
        """
        labels = np.zeros(len(possible), np.int64)
        open_ = np.flatnonzero(possible)
        if not len(open_):
            return labels
        new = np.diff(open_, prepend=-2) != 1
        new |= np.isin(open_, first_words)
        begins = np.flatnonzero(new)
        lengths = np.diff(np.append(begins, len(open_)))
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = begins[order], lengths[order]
        scores = _emissions(self.weights, features[:, open_], possible[open_])
        inside = ~np.isin(open_[begins], first_words)
        best = scores[begins] + np.where(inside[:, None], self.transitions[0], 0)
        back = np.zeros((len(open_), len(LABELS)), np.int8)
        last = best.copy()
        for t in range(1, lengths[0]):
            live = np.searchsorted(-lengths, -t, side="left")
            moves = last[:live, :, None] + self.transitions
            back[begins[:live] + t] = moves.argmax(axis=1)
            last[:live] = moves.max(axis=1) + scores[begins[:live] + t]
        after = open_[begins + lengths - 1] + 1
        inner_end = (after < len(possible)) & ~np.isin(after, first_words)
        state = (last + np.where(inner_end[:, None], self.transitions[:, 0], 0)).argmax(axis=1)
        for t in range(lengths[0] - 1, -1, -1):
            live = np.searchsorted(-lengths, -t, side="left")
            labels[open_[begins[:live] + t]] = state[:live]
            if t:
                state[:live] = back[begins[:live] + t, state[:live]]
        return labels


def _value_end(joined: bytes, start: int) -> tuple[int, bool]:
    """End of the value that starts here, and whether it is one word in quotes."""
    quote = joined[start - 1 : start]
    if quote not in (b'"', b"'", b"`"):
        return _END.search(joined, start).start(), False
    blank = _BLANK.search(joined, start).start()
    closing = joined.find(quote, start, blank)
    return (blank, False) if closing < 0 else (closing, True)


def _words_of(texts: list[bytes]):
    """Joined bytes, word starts and ends, first word of each text, features, and whether a word can be anything but `other`.

    Words end at blanks and quotes; runs of the signs `:`, `=` and `>` are words of their own. But the
    value that a cue and a link lead to is one word, whatever signs it holds. Only cues, links and such
    values can be anything but `other`.
    """
    joined = b" ".join(texts) + b" "
    data = np.frombuffer(joined, np.uint8)
    parts = _PARTS[data]
    changes = np.flatnonzero(np.diff(parts, prepend=0))
    inside = parts[changes] > 0
    starts, ends = changes[inside], np.append(changes[1:], len(data))[inside]
    sign = parts[starts] == 1
    breaks = np.concatenate(([-1], np.flatnonzero(_CLASSES[data] == 0)))
    last_part = np.maximum(starts, breaks[np.searchsorted(breaks, ends) - 1] + 1)
    hashes = range_hashes(data, np.where(sign, starts, last_part), ends)
    cue, link = np.isin(hashes, CUE_HASHES), np.isin(hashes, LINK_HASHES)
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])

    lead = np.zeros(len(starts), np.int64)
    keep = np.ones(len(starts), bool)
    done = 0
    for i in (np.flatnonzero(cue[:-2] & link[1:-1]) + 2).tolist():
        start = int(starts[i])
        text_start = text_starts[np.searchsorted(text_starts, start, side="right") - 1]
        if starts[i - 2] < max(done, text_start) or b"\n" in joined[ends[i - 1] : start]:
            continue
        done, quoted = _value_end(joined, start)
        ends[i] = done
        lead[i] = 1 + 2 * int(sign[i - 1]) + quoted
        cue[i] = link[i] = False
        keep[i + 1 : np.searchsorted(starts, done)] = False
    starts, ends, cue, link, lead = (x[keep] for x in (starts, ends, cue, link, lead))
    features = word_shapes(data, starts, ends, cue, link, lead)
    return joined, starts, ends, np.searchsorted(starts, text_starts), features, cue | link | (lead > 0)


def credential_spans(model: SequenceModel, texts: list[bytes]) -> list[list[tuple[int, int]]]:
    """Byte spans of the values labelled as credentials in each text, without quotes and closing punctuation."""
    joined, starts, ends, first_words, features, possible = _words_of(texts)
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    labels = model.decode(features, possible, first_words)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for i in np.flatnonzero(labels == LABELS.index("credential")).tolist():
        word = joined[starts[i] : ends[i]]
        core = word.strip(b"\"'`,.;:!?()[]{}<>*$%&#|")
        if core:
            text = int(np.searchsorted(text_starts, starts[i], side="right")) - 1
            begin = int(starts[i] - text_starts[text]) + word.index(core)
            spans[text].append((begin, begin + len(core)))
    return spans
