"""State machines for byte-level BPE: encoding bytes to tokens, and decoding token bytes to text.

A token sequence is a valid BPE output if and only if every adjacent pair is (Berglund, Martens
and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). A nondeterministic transducer can thus
hypothesise token boundaries and validate each token against the previous one. Its deterministic form
tracks all hypotheses at once and emits their common prefix. The hypotheses converge after a lookahead
that depends only on the merges, so encoding takes linear time for text of any length.
"""

import marshal
from os.path import commonprefix

from threatlens.operators.tasks import ships_with_task

# Maximum arcs cached per worker. A full cache is cleared and rebuilt on demand, without affecting results.
MAX_ARCS = 500_000

# Later marshal versions can serialise equal values to different bytes.
_CANONICAL_MARSHAL = 2

# Token ids are stored as the code points of a string, which is Python's most compact sequence.
Tokens = str

# A hypothesis holds the pending (not yet emitted) tokens and the byte prefix of the next token.
Hypothesis = tuple[Tokens, bytes]


def merges_from_ranks(ranks: dict[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each multi-byte token to the pair of tokens it is merged from."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte")
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            min_rank, pos = min(
                (ranks.get(parts[i] + parts[i + 1], rank), i)
                for i in range(len(parts) - 1)
            )
            if min_rank >= rank:
                raise ValueError(f"Token {rank} is not a merge of two earlier tokens")
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(parts) == 2:
            merges[rank] = (ranks[parts[0]], ranks[parts[1]])
    return merges


@ships_with_task
class MergeTransducer:
    """A transducer from bytes to BPE tokens. Each state is a set of hypotheses; arcs are built lazily."""

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = MAX_ARCS) -> None:
        self._ranks, self._max_arcs = ranks, max_arcs
        self._halves = merges_from_ranks(ranks)
        self._merged = {pair: token for token, pair in self._halves.items()}
        self._unfinished = {
            token[:length] for token in ranks for length in range(1, len(token))
        }
        # Keyed by state and byte. Each value is the next state id as a code point, followed by the tokens to emit.
        self._arcs: dict[int, str] = {}
        self._forget()

    def encode(self, piece: bytes) -> Tokens:
        """Encode one piece of text as tokens."""
        arcs, state, tokens = self._arcs, 0, ""
        for byte in piece:
            arc = arcs.get(state << 8 | byte) or self._build_arc(state, byte)
            state = ord(arc[0])
            tokens += arc[1:]
        return tokens + self._endings[state]

    def _forget(self) -> None:
        self._arcs.clear()
        self._states: dict[bytes, int] = {}
        self._guesses: list[bytes] = []
        self._endings: list[Tokens] = []
        self._state_of([("", b"")])

    def _state_of(self, hypotheses: list[Hypothesis]) -> int:
        """Get or create the state id. Hypotheses are only needed to build arcs, so they are stored serialised."""
        serialised = marshal.dumps(hypotheses, _CANONICAL_MARSHAL)
        state = self._states.setdefault(serialised, len(self._guesses))
        if state == len(self._guesses):
            self._guesses.append(serialised)
            self._endings.append(hypotheses[-1][0])
        return state

    def _build_arc(self, state: int, byte: int) -> str:
        hypotheses = marshal.loads(self._guesses[state])
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._state_of(hypotheses)

        next_byte = byte.to_bytes()
        extended = [(tokens, prefix + next_byte) for tokens, prefix in hypotheses]
        # Exactly one hypothesis can complete a token here. It goes last and is the output if the input ends here.
        completed = next(
            tokens + chr(rank)
            for tokens, prefix in extended
            if (rank := self._ranks.get(prefix)) is not None
            and (not tokens or self._stay_apart(ord(tokens[-1]), rank))
        )
        active = [
            *(
                hypothesis
                for hypothesis in extended
                if hypothesis[1] in self._unfinished
            ),
            (completed, b""),
        ]
        emitted = commonprefix([tokens for tokens, _ in active])
        next_state = self._state_of(
            [(tokens[len(emitted) :], prefix) for tokens, prefix in active]
        )
        arc = self._arcs[state << 8 | byte] = chr(next_state) + emitted
        return arc

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as the same two tokens.

        Their merges are undone in reverse order. No intermediate pair spanning the token boundary may have
        a merge that precedes the one just undone. Ties between equal merges go to the leftmost.
        """
        undone_rank = float("inf")
        while self._merged.get((left, right), undone_rank) >= undone_rank:
            if left in self._halves and (left > right or right not in self._halves):
                undone_rank, left = left, self._halves[left][1]
            elif right in self._halves:
                undone_rank = right + 0.5
                right = self._halves[right][0]
            else:
                return True
        return False


# Well-formed UTF-8 (Unicode, table 3-7): maps each state to its valid byte ranges and their next states.
_UTF8_ARCS = {
    "ready": [
        (0xC2, 0xDF, "needs 1"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "needs 2"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "needs 2"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "needs 3"),
        (0xF4, 0xF4, "after F4"),
    ],
    "needs 1": [(0x80, 0xBF, "ready")],
    "needs 2": [(0x80, 0xBF, "needs 1")],
    "needs 3": [(0x80, 0xBF, "needs 2")],
    "after E0": [(0xA0, 0xBF, "needs 1")],
    "after ED": [(0x80, 0x9F, "needs 1")],
    "after F0": [(0x90, 0xBF, "needs 2")],
    "after F4": [(0x80, 0x8F, "needs 2")],
}
_UTF8_TRANSITIONS = {
    (state, byte): next_state
    for state, arcs in _UTF8_ARCS.items()
    for low, high, next_state in arcs
    for byte in range(low, high + 1)
}


class Utf8StreamDecoder:
    """An incremental UTF-8 decoder that buffers incomplete characters between chunks."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Decode a chunk, buffering any incomplete trailing character. Invalid bytes become U+FFFD."""
        data = self._held + chunk
        state, decode_end = "ready", len(data)
        # An incomplete character has at most three bytes, so earlier bytes cannot affect the final state.
        for pos in range(max(0, len(data) - 3), len(data)):
            if state == "ready" or (state, data[pos]) not in _UTF8_TRANSITIONS:
                state, decode_end = "ready", pos
            state = _UTF8_TRANSITIONS.get((state, data[pos]), "ready")
        if state == "ready":
            decode_end = len(data)
        self._held = data[decode_end:]
        return data[:decode_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD if the input ended mid-character. The decoder can then be reused."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
