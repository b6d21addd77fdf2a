"""Minimal acyclic transducers: sorted terms as one small automaton that gives each its ordinal."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np


@dataclass
class Transducer:
    """States are numbered so that targets come first, and the root is the last one.

    ``arcs`` holds ``state * 256 + byte`` in order, with the ``target`` of each arc and
    ``skipped``, the number of terms that sort before those behind the arc.
    """

    arcs: np.ndarray
    target: np.ndarray
    skipped: np.ndarray
    final: np.ndarray
    terms: int

    @classmethod
    def of(cls, terms: Iterable[bytes]) -> Transducer:
        """The transducer of distinct terms in ascending order.

        A state is finished as soon as no later term can pass it, and an equal finished
        state takes its place, so memory follows the automaton and not the terms.
        """
        known: dict[tuple, int] = {}
        accepts: list[int] = []
        last, path = b"", [(False, [])]

        def finish(depth: int) -> None:
            while len(path) > depth:
                final, arcs = path.pop()
                state = known.setdefault((final, *arcs), len(known))
                if state == len(accepts):
                    accepts.append(final + sum(accepts[to] for _, to in arcs))
                if path:
                    path[-1][1].append((last[len(path) - 1], state))

        for term in terms:
            shared = len(commonprefix([last, term]))
            finish(shared + 1)
            path.extend((i == len(term) - 1, []) for i in range(shared, len(term)))
            last = term
        # the root is new unless there are no terms, since no other state accepts as many
        finish(0)
        arcs, target, skipped = [], [], []
        for state, (final, *out) in enumerate(known):
            before = int(final)
            for byte, to in out:
                arcs.append(state << 8 | byte)
                target.append(to)
                skipped.append(before)
                before += accepts[to]
        return cls(np.array(arcs, np.uint64), np.array(target, np.uint32), np.array(skipped, np.uint32), np.array([key[0] for key in known], bool), accepts[-1])

    def parts(self) -> list[bytes]:
        """The arrays as bytes, in the order that :meth:`load` takes them."""
        return [part.tobytes() for part in (self.arcs, self.target, self.skipped, self.final)]

    @classmethod
    def load(cls, parts: list[bytes], terms: int) -> Transducer:
        return cls(*(np.frombuffer(part, kind) for part, kind in zip(parts, (np.uint64, np.uint32, np.uint32, bool))), terms)

    def ordinals(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The ordinal of the term in each byte range of ``data``, or -1 where it is none."""
        out = np.full(len(start), -1, dtype=np.int64)
        row, at, place = np.arange(len(start)), start, np.zeros(len(start), np.int64)
        state = np.full(len(start), len(self.final) - 1, dtype=np.uint64)
        while len(row):
            ended = at == end[row]
            accepted = ended & self.final[state]
            out[row[accepted]] = place[accepted]
            row, at, place, state = row[~ended], at[~ended], place[~ended], state[~ended]
            if not len(self.arcs):
                break
            wanted = state << np.uint64(8) | data[at]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            on = self.arcs[arc] == wanted
            arc = arc[on]
            row, at, place, state = row[on], at[on] + 1, place[on] + self.skipped[arc], self.target[arc].astype(np.uint64)
        return out

    def term(self, ordinal: int) -> bytes:
        """The term with this ordinal."""
        out, state = bytearray(), len(self.final) - 1
        while ordinal or not self.final[state]:
            first, stop = np.searchsorted(self.arcs, np.array([state << 8, (state + 1) << 8], np.uint64))
            arc = first + int(np.searchsorted(self.skipped[first:stop], ordinal, side="right")) - 1
            out.append(int(self.arcs[arc]) & 255)
            ordinal -= int(self.skipped[arc])
            state = int(self.target[arc])
        return bytes(out)
