"""Batch Viterbi segmentation of words, sharing the forward pass over common prefixes."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise
from math import inf

_CACHE_ENTRIES = 1 << 17
# SentencePiece scores an unknown character this far below the rarest piece.
_UNKNOWN_PENALTY = 10


class Segmenter:
    """Finds the best segmentation of each word into subword pieces.

    For a unigram model, ``scores`` are log probabilities and the best path maximises their sum. For a BPE model
    (``is_bpe``) they are merge priorities, whose sum is meaningless. A path is then the BPE result if and only if
    merging leaves each pair of adjacent pieces unchanged. A step therefore costs nothing if its pair is unchanged
    and is disallowed otherwise, and the only valid path is the BPE encoding.

    ``piece_to_ids`` returns the token ids of a piece or an out-of-vocabulary character.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        is_bpe: bool,
        piece_to_ids: Callable[[str], Sequence[int]],
    ):
        self._scores = scores
        self._by_merges = is_bpe
        self._ids_of = piece_to_ids
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        }
        self._advance = lru_cache(_CACHE_ENTRIES)(self._pieces_ending)
        self._may_follow = (
            lru_cache(_CACHE_ENTRIES)(self._survives_merging)
            if is_bpe
            else lambda *_: True
        )

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word.

        Sorted words are the leaves of their trie in depth-first order, so only the path from the root is kept. Each
        node stores the best score of its prefix, the last piece and a backpointer to the node before that piece.
        """
        advance = self._advance
        may_follow = self._may_follow
        path, prev_word = [(0.0, "", (), None, "")], ""
        for word in sorted_words:
            common_prefix_len = 0
            for prev_char, current_char in zip(prev_word, word, strict=False):
                if prev_char != current_char:
                    break
                common_prefix_len += 1
            del path[common_prefix_len + 1 :]

            suffix = path[-1][4]
            for char in word[common_prefix_len:]:
                suffix, pieces = advance(suffix + char)
                best_score = -inf
                for piece, length, score, ids in pieces:
                    prev_node = path[-length]
                    if prev_node[0] + score > best_score and may_follow(
                        prev_node[1], piece
                    ):
                        best_score = prev_node[0] + score
                        node = (best_score, piece, ids, prev_node, suffix)
                        if self._by_merges:
                            break
                path.append(node)

            reversed_ids, node, prev_word = [], path[-1], word
            while node:
                reversed_ids += node[2]
                node = node[3]
            yield reversed_ids[::-1]

    def _pieces_ending(self, text: str) -> tuple[str, list[tuple]]:
        """Return the longest suffix that is a prefix of a piece, and the pieces ``text`` ends with, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        scores = [
            0.0 if self._by_merges else self._scores.get(piece, self._unknown_score)
            for piece in pieces
        ]
        steps = [
            (piece, len(piece), score, self._ids_of(piece)[::-1])
            for piece, score in zip(pieces, scores)
        ]
        return next(suffix for suffix in suffixes if suffix in self._beginnings), steps

    def _survives_merging(self, left: str, right: str) -> bool:
        """Check whether merging two pieces' characters, by priority and then leftmost first, reproduces the pieces."""
        symbols = list(left + right)
        get_priority = self._scores.get
        priorities = [
            get_priority(first + second, -inf) for first, second in pairwise(symbols)
        ]
        while priorities and (max_priority := max(priorities)) > -inf:
            index = priorities.index(max_priority)
            del priorities[index]
            symbols[index] += symbols.pop(index + 1)
            if index:
                priorities[index - 1] = get_priority(
                    symbols[index - 1] + symbols[index], -inf
                )
            if index < len(priorities):
                priorities[index] = get_priority(
                    symbols[index] + symbols[index + 1], -inf
                )
        return symbols == ([left, right] if left else [right])
