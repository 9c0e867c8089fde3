"""Token counts of whole texts with a byte-pair tokenizer compiled to a finite-state transducer.

In a byte-pair tokenizer a sequence of tokens is the right one exactly if every two
neighbours are: merging their joined text gives the same two tokens again. The last
token of a text that grows by one character therefore depends only on the tokens that
ended at the last few positions, and these form a finite set of states. Each transition
of the transducer reads one character and carries how many tokens the text has more (or
fewer) than before. States are built when a text first needs them.

No token continues past a space, so the transducer is back in its first state wherever
a new word begins. A chunk of text maps the state before it to the state after it and a
count: its words between the first and the last such place have a fixed count, and only
the pieces at its ends depend on the neighbours. These maps compose in any grouping, so
the chunks of a long text are counted independently and combined pairwise.
"""

from __future__ import annotations

import heapq
import math
import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.common import result_names

SPACE = "▁"  # what the tokenizer writes for a space


class TokenTransducer:
    """Counts the tokens of texts; ``counts`` remembers the words met most recently."""

    def __init__(self, model: bytes, max_states: int = 150_000, max_words: int = 1_200_000):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        t = self.tokenizer
        ids = [i for i in range(t.vocab_size()) if not (t.is_control(i) or t.is_unknown(i) or t.is_byte(i) or t.is_unused(i))]
        self.scores = {t.id_to_piece(i): t.get_score(i) for i in ids}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores):
            raise ValueError("the tokenizer has tokens that continue past a space")
        self.joined = {piece[k : k + 2] for piece in self.scores for k in range(len(piece) - 1)}
        self.prefixes = {piece[:k] for piece in self.scores for k in range(1, len(piece))}
        self.max_states, self.max_words = max_states, max_words
        self.pairs: dict[tuple[str, str], bool] = {}
        self.counts: dict[str, int] = {}
        self._restart()

    def _restart(self) -> None:
        self.states: dict = {}
        self.start = self._state("", (("", 0),))

    def _state(self, suffix: str, ends: tuple) -> dict:
        """The state with this recent text and these tokens ending at its last positions."""
        return self.states.setdefault((suffix, ends), {None: (suffix, ends)})

    def merge(self, text: str, until: int = 1) -> list[str]:
        """The tokens of a text by merging neighbours, best score first, leftmost first.

        Stops when only ``until`` parts are left.
        """
        left = len(text)
        parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        queue = [(-self.scores[p], i, p) for i in range(len(text) - 1) if (p := text[i : i + 2]) in self.scores]
        heapq.heapify(queue)
        while queue and left > until:
            _, i, piece = heapq.heappop(queue)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != piece:
                continue
            parts[i], parts[j], after[i], left = piece, "", after[j], left - 1
            if after[j] < len(parts):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (p := parts[a] + parts[b]) in self.scores:
                    heapq.heappush(queue, (-self.scores[p], a, p))
        return [p for p in parts if p]

    def _fits(self, left: str, right: str) -> bool:
        """Whether ``right`` can be the token that follows ``left`` (or that begins the text).

        Goes back through the merges that made the two, latest first. They stay apart
        unless the parts at their border could have merged before one of these merges.
        """
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        known, scores, next_merge, a, b = self._whole(right), self.scores, float("-inf"), left, right
        while known and a:
            if scores.get(a + b, float("-inf")) > next_merge:
                known = False
            elif len(a) > 1 and (len(b) == 1 or scores[a] < scores[b]):
                next_merge, a = scores[a], self._halves(a)[1]
            elif len(b) > 1:  # of equal merges the left one comes first, so the border's does
                next_merge, b = math.nextafter(scores[b], float("-inf")), self._halves(b)[0]
            else:
                break
        if len(self.pairs) > 2 * self.max_states:
            self.pairs.clear()
        self.pairs[left, right] = known
        return known

    @lru_cache(maxsize=100_000)
    def _halves(self, token: str) -> list[str]:
        """The two parts that merge last into a token."""
        return self.merge(token, until=2)

    @lru_cache(maxsize=100_000)
    def _whole(self, token: str) -> bool:
        """Whether the text of a token alone gives that token."""
        return self.merge(token) == [token]

    @lru_cache(maxsize=100_000)
    def _recent(self, text: str) -> tuple[list[str], str, list[bool]]:
        """For the recent text: the tokens that may end it, what of it may still go on, and from where."""
        tokens = [text[i:] for i in range(len(text)) if text[i:] in self.scores or i == len(text) - 1]
        while text and text not in self.prefixes:
            text = text[1:]
        return tokens, text, [text[-k:] in self.prefixes for k in range(1, len(text) + 1)]

    def _extend(self, state: dict, char: str) -> tuple[dict, int]:
        """Build the transition that reads ``char`` in ``state``."""
        suffix, ends = state[None]
        tokens, text, open_from = self._recent(suffix + char)
        for token in tokens:
            before = ends[len(token) - 1]
            if self._fits(before[0], token):
                break
        more = before[1] + (1 if token in self.scores else len(char.encode("utf-8", "replace")))
        # An earlier position matters only while a token that began there may still go on.
        old = [(end[0], end[1] - more) if going_on else None for end, going_on in zip(ends, open_from)]
        state[char] = step = (self._state(text, ((token, 0), *old)), more)
        return step

    def word(self, word: str) -> int:
        """Tokens of one word with the space before it."""
        total, end = 0, len(word)
        while end > 1 and word[end - 2 : end] not in self.joined:  # as a full stop: no token holds these two characters
            end -= 1
            total += 1 if word[end] in self.scores else len(word[end].encode("utf-8", "replace"))
        if end < len(word):
            word = word[:end]
            if word in self.counts:
                return total + self.counts[word]
        if len(self.states) > self.max_states:
            self._restart()
        state = self.start
        for char in SPACE + word:
            state, more = state.get(char) or self._extend(state, char)
            total += more
        return total

    def pieces(self, text: str) -> int:
        """Tokens of a text that begins with a space, in the tokenizer's own writing."""
        words, counts, total = text.split(SPACE)[1:], self.counts, 0
        if "" in words:  # several spaces in a row, or one at the end
            words = []
            for spaces, word in re.findall(f"({SPACE}+)([^{SPACE}]*)", text):
                if len(spaces) == 1 and word:
                    words.append(word)
                elif (key := spaces + word) in counts:
                    total += counts[key]
                else:
                    counts[key] = len(self._bytes_apart(self.merge(key)))
                    total += counts[key]
        try:
            return total + sum(map(counts.__getitem__, words))
        except KeyError:
            if len(counts) > self.max_words:
                counts.clear()
            counts.update({w: self.word(w) for w in set(words).difference(counts)})
            return total + sum(map(counts.__getitem__, words))

    def _bytes_apart(self, tokens: list[str]) -> list:
        """Tokens outside the vocabulary as their single bytes."""
        return [x for t in tokens for x in ([t] if t in self.scores else t.encode("utf-8", "replace"))]

    def chunk(self, text: str) -> tuple[str, int | None, str]:
        """What a chunk does to a count: (text before its first word start, tokens, text from its last one).

        A chunk in which no word begins is (its text, None, '').
        """
        first = re.search(f"(?<=[^{SPACE}]){SPACE}", text)
        if not first:
            return text, None, ""
        last = text.rfind(SPACE)
        while text[last - 1] == SPACE:
            last -= 1
        return text[: first.start()], self.pieces(text[first.start() : last]), text[last:]

    def compose(self, one: tuple, two: tuple) -> tuple:
        """What two neighbouring chunks do together."""
        if one[1] is None:
            return one[0] + two[0], two[1], two[2]
        if two[1] is None:
            return one[0], one[1], one[2] + two[0]
        return one[0], one[1] + self.pieces(one[2] + two[0]) + two[1], two[2]

    def count(self, text: str, chunk_chars: int = 65_536) -> int:
        """Tokens of a whole text."""
        text = self.tokenizer.normalize(text)
        if len(text) <= chunk_chars:
            return self.pieces(text)
        maps = [self.chunk(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, total, tail = maps[0]
        return self.pieces(head) + (total or 0) + self.pieces(tail)


@lru_cache(maxsize=1)
def _transducer(model: bytes) -> TokenTransducer:
    """One transducer per worker process, kept from task to task."""
    return TokenTransducer(model)


def count_tokens(docs: DataFrame, model_file: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, with ``n_bytes`` (UTF-8) and ``n_tokens`` of its text.

    ``model_file`` is a sentencepiece byte-pair model that the driver can read; its tokens
    are counted without begin or end marks, and strings that look like special tokens are
    ordinary text. NULL and empty texts have no bytes and no tokens. A result whose name a
    column in ``keep`` has already gets underscores.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    n_bytes, n_tokens = result_names(docs, keep, "n_bytes", "n_tokens")
    slim = docs.select(*keep, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias(n_bytes), F.col(text).alias(n_tokens))

    def compute(batches):
        transducer = _transducer(model.value)
        for batch in batches:
            counts = [transducer.count(t.as_py() or "") for t in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], batch.schema.names)

    return slim.mapInArrow(compute, T.StructType([*slim.schema.fields[:-1], T.StructField(n_tokens, T.LongType())]))
