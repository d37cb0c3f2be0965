"""Byte-pair encoding by dynamic programming over the prefixes of a word.

Every prefix of a byte-pair encoding is itself the encoding of the text it covers, and a sequence
is a valid encoding if and only if all adjacent tokens are compatible. So of all tokens ending at a
given position, exactly one is compatible with the last token of the preceding prefix. An automaton
lists the tokens ending at each position, a table stores the compatible one, and token lengths act
as back-pointers. Merges are never replayed, and the running time is linear in the word length.
"""

import math
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

_NONE = -1
_MAX_CACHED_PAIRS = 150_000


class PrefixEncoder:
    """Byte-pair encoder for words made up of the symbols in ``alphabet``.

    ``alphabet`` maps each symbol to its token. ``merges`` are (left, right, merged) tokens in rank
    order.
    """

    def __init__(
        self, alphabet: Mapping[str, int], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        self._size = 1 + max([*alphabet.values(), *(merged for _, _, merged in merges)])
        self._merge_ranks: dict[int, int] = {}
        self._born, self._lefts, self._rights = (
            array("i", [_NONE]) * self._size for _ in range(3)
        )
        self._verdicts: dict[int, bool] = {}
        token_texts = {token: symbol for symbol, token in alphabet.items()}
        known_tokens = set(token_texts)
        for rank, (left, right, merged) in enumerate(merges):
            if (
                left not in known_tokens
                or right not in known_tokens
                or merged in known_tokens
            ):
                raise ValueError("every merge must make a new token from earlier ones")
            known_tokens.add(merged)
            # Skip tokens whose text does not encode to the token itself; they are never emitted.
            if (
                left in token_texts
                and right in token_texts
                and self.compatible(left, right)
            ):
                token_texts[merged] = token_texts[left] + token_texts[right]
            self._merge_ranks[left * self._size + right] = rank
            self._born[merged], self._lefts[merged], self._rights[merged] = (
                rank,
                left,
                right,
            )
        self._lengths = [len(token_texts.get(token, "")) for token in range(self._size)]
        self._automaton = _build_automaton(token_texts, self._size)

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to exactly those tokens.

        Their merges are undone in reverse rank order. At each step, the two tokens at the boundary
        must not have a merge that would have been applied earlier; ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._merge_ranks.get(left * self._size + right, math.inf) >= rank_limit:
            if self._born[left] > self._born[right]:
                rank_limit = self._born[left]
                left = self._rights[left]
            elif self._born[right] != _NONE:
                rank_limit = self._born[right] + 1
                right = self._lefts[right]
            else:
                return True
        return False

    def encode(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the tokens of each word.

        Sort the words for best performance: consecutive words reuse the table entries of their
        common prefix.
        """
        transitions, failure_links, longest, shorter = self._automaton
        lengths = self._lengths
        pair_cache = self._verdicts
        vocab_size = self._size
        states, last_tokens, prev_word = [0], [_NONE], ""
        for word in words:
            end = 0
            for symbol, prev_symbol in zip(word, prev_word):
                if symbol != prev_symbol:
                    break
                end += 1
            del states[end + 1 :], last_tokens[end + 1 :]
            state, prev_word = states[end], word
            for symbol in word[end:]:
                next_states = transitions[symbol]
                while state not in next_states:
                    state = failure_links[state]
                state, end = next_states[state], end + 1
                token = longest[state]
                while (prev_token := last_tokens[end - lengths[token]]) != _NONE:
                    is_compatible = pair_cache.get(prev_token * vocab_size + token)
                    if is_compatible is None:
                        is_compatible = pair_cache[prev_token * vocab_size + token] = (
                            self.compatible(prev_token, token)
                        )
                    if is_compatible:
                        break
                    token = shorter[token]
                states.append(state)
                last_tokens.append(token)
            tokens = []
            while end:
                tokens.append(last_tokens[end])
                end -= lengths[last_tokens[end]]
            tokens.reverse()
            yield tokens
        if len(pair_cache) > _MAX_CACHED_PAIRS:
            pair_cache.clear()


class _Automaton(NamedTuple):
    """An Aho-Corasick automaton whose states are token prefixes; state 0 is the empty prefix.

    ``steps[symbol][state]`` is the transition table, and ``fallbacks`` holds each state's failure
    link to its longest proper suffix. To list the tokens ending at a state, start with
    ``longest[state]`` and follow the ``shorter`` links.
    """

    steps: dict[str, dict[int, int]]
    fallbacks: array
    longest: array
    shorter: array


def _build_automaton(token_texts: Mapping[int, str], vocab_size: int) -> _Automaton:
    vocab = {text: token for token, text in token_texts.items()}
    prefixes = {text[:end] for text in vocab for end in range(1, len(text) + 1)}
    states, transitions = {"": 0}, defaultdict(dict)
    failure_links = array("i", [0])
    longest = array("i", [_NONE])
    shorter = array("i", [_NONE]) * vocab_size
    for prefix in sorted(prefixes, key=len):
        suffixes = (prefix[start:] for start in range(1, len(prefix) + 1))
        failure_state = next(states[suffix] for suffix in suffixes if suffix in states)
        states[prefix] = transitions[prefix[-1]][states[prefix[:-1]]] = len(states)
        failure_links.append(failure_state)
        longest.append(vocab.get(prefix, longest[failure_state]))
        if prefix in vocab:
            shorter[vocab[prefix]] = longest[failure_state]
    return _Automaton(dict(transitions), failure_links, longest, shorter)
