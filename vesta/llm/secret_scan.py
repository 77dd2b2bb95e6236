"""Credentials in texts, found by one automaton for all rules.

One pass over a text's bytes, from the last to the first, tells at which bytes a match of
which rule begins. Each rule then takes its leftmost match, follows it to its longest end,
and goes on behind it. Only bytes of matches are read again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import length_hint

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesta.llm.automaton import Automaton, compile_patterns


@dataclass(frozen=True)
class Rule:
    """A match of ``pattern`` counts if the same bytes also match ``full``, where given.

    A match that fails still uses up its bytes, so nothing is found inside it.
    """

    kind: str
    pattern: str
    full: str | None = None


_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_WORD = "[A-Za-z0-9_-]"

#: Assignments to telling names, cloud access keys and long hexadecimal runs.
BASE_RULES = (
    Rule("assign", _NAME + "[A-Za-z0-9+/_.=-]+", _NAME + "[A-Za-z0-9+/_.=-]{6,}"),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
#: Published token formats of code hosts, chat, maps and payment services, signed web tokens,
#: private keys, and addresses with a password.
RULES = BASE_RULES + (
    Rule("code_host", "gh[oprsu]_[A-Za-z0-9]+", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", "xox[abeoprs]-[A-Za-z0-9-]+", "xox[abeoprs]-[A-Za-z0-9-]{20,}"),
    Rule("maps", f"AIza{_WORD}+", f"AIza{_WORD}{{35}}"),
    Rule("payment", "[rs]k_live_[A-Za-z0-9]+", "[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("web_token", rf"eyJ{_WORD}+\.eyJ{_WORD}+\.{_WORD}+"),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("login", r"://[A-Za-z0-9_.%-]+:[^\x00-\x20/@:\x22'<>]+@[A-Za-z0-9]"),
)


@dataclass(frozen=True)
class Automata:
    """One automaton that marks where matches of all rules begin, and each rule's for their ends."""

    kinds: list[str]
    begins: Automaton
    ends: list[Automaton]


def compile_rules(rules: Sequence[Rule]) -> Automata:
    return Automata([r.kind for r in rules],
                    compile_patterns([r.pattern for r in rules], anywhere=True, backwards=True),
                    [compile_patterns([r.pattern, r.full or r.pattern]) for r in rules])


class Scanner:
    """Finds the spans of all rules in one text after another."""

    def __init__(self, automata: Automata) -> None:
        self.begins, self.classes = automata.begins.linked(), automata.begins.classes
        self.ends = [(a.linked(), a.classes) for a in automata.ends]
        self.sets = sorted(set(automata.begins.ends), key=sorted)
        self.code = {own: i for i, own in enumerate(self.sets)}

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """``(start, rule, end)`` in characters, by start and rule; ends are exclusive."""
        state, marks = self.begins, bytearray(len(text))
        begun, left = len(state) - 1, iter(text.translate(self.classes)[::-1])
        for byte in left:
            state = state[byte]
            if state[begun]:
                marks[length_hint(left)] = self.code[state[begun]]
        if marks.count(0) == len(marks):
            return []
        found = []
        for rule, ends in enumerate(self.ends):
            own = marks.translate(bytes(rule in own for own in self.sets).ljust(256, b"\0"))
            start = own.find(1)
            while start >= 0:
                end, whole = _longest(*ends, text, start)
                if whole:
                    found.append((start, rule, end))
                start = own.find(1, end)
        if not text.isascii():
            letters = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
            found = [(int(letters[start]) - 1, rule, int(letters[end - 1])) for start, rule, end in found]
        return sorted(found)


def _longest(state: list, classes: bytes, text: bytes, at: int) -> tuple[int, bool]:
    """End of the longest match that begins at byte ``at``, and whether it is a full one."""
    end, whole = at, False
    for at in range(at, len(text)):
        state = state[classes[text[at]]]
        if state[-1]:
            end, whole = at + 1, 1 in state[-1]
        elif state[-1] is None:
            break
    return end, whole


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: an array of ``(kind, start, end)`` for each whole text.

    Of every kind, the leftmost matches that don't overlap, each as long as it can be; kinds may
    overlap each other. Positions count characters. Ordered by start, then by the order of
    ``rules``. A null or empty text has no spans. A column named ``spans`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(compile_rules(rules))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds, scanner = shared.value.kinds, Scanner(shared.value)
        for texts in batches:
            yield pa.array([[{"kind": kinds[rule], "start": start, "end": end}
                             for start, rule, end in scanner.spans(value.as_py() or b"")]
                            for value in texts], kind)

    find = F.arrow_udf(scan, "array<struct<kind:string,start:long,end:long>>")
    plain = [c for c in docs.columns if c.lower() != "spans"]
    return docs.select(*plain, find(F.col(text).cast("binary")).alias("spans"))
