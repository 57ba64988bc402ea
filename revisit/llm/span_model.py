"""A semi-Markov conditional random field that finds personal data by its whole span.

A text is cut into segments: single tokens of plain text, and entities of up to
``MOST_TOKENS`` tokens.  An entity is scored as a whole (its digits, groups,
separators, check digit and surroundings), and dynamic programming picks the
boundaries and types that score best together.  The model is fitted by maximum
likelihood on lines made from ``training_lines``, so it is the same for every corpus.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from functools import lru_cache
from itertools import accumulate

KINDS = ("email", "ip", "card", "phone")
# An entity's most tokens and characters.
MOST_TOKENS, MOST_CHARS = 24, 80
_TOKEN = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
_AT = re.compile(r"@|[(\[]\s?at\s?[)\]]", re.IGNORECASE)
_HEX_GROUP = re.compile(r"[0-9A-Fa-f]{1,4}")
_MAIL = re.compile(r"[\w.%+-]+( ?@ ?|\s?[(\[]\s?at\s?[)\]]\s?)[\w-]+((\.|\s?[(\[]\s?dot\s?[)\]]\s?)[\w-]+)+", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(d - 9 if d > 9 else d for d in doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _side(text: str, at: int) -> str:
    """What kind of character is next to a span."""
    char = text[at] if 0 <= at < len(text) else " "
    return "a" if char.isalpha() else "9" if char.isdigit() else " " if char.isspace() else char


def _features(text: str, start: int, end: int, kind: str) -> list[str]:
    span = text[start:end]
    groups = re.findall(r"[0-9]+", span)
    marks = "".join(sorted(set(re.sub(r"[A-Za-z0-9]", "", span))))
    found = ["any", f"before {_side(text, start - 1)}", f"after {_side(text, end)}{_side(text, end + 1) if end < len(text) else ' '}", f"marks {marks}"]
    found.append(f"brackets {span.count('(') - span.count(')')}")
    if kind == "email":
        found += [f"whole {bool(_MAIL.fullmatch(span))}", f"spaces {span.count(' ')}"]
    elif kind == "ip":
        parts = span.split(":")
        sizes = all(len(part) <= 4 for part in parts)
        found += [f"parts {len(parts)} {'::' in span} {sizes}", f"whole {sizes and (len(parts) == 8 or '::' in span)}"]
    else:
        found += [f"digits {sum(map(len, groups))}", f"groups {'-'.join(str(len(g)) for g in groups)}", f"letters {bool(re.search('[A-Za-z]', span))}"]
        found.append(f"shape {re.sub('[0-9]', '9', span)}")
        found.append(f"starts {span[0] if span[0] in '+(' else span[:2] if span[0] == '0' else 'other'}")
        if kind == "card":
            found.append(f"check {passes_luhn(''.join(groups))}")
    return [f"{kind} {feature}" for feature in found]


def candidates(text: str, low: int = 0, high: int | None = None) -> tuple[list[int], list[tuple[int, int, str]]]:
    """Token borders of ``text[low:high]`` and the spans (first and last border, kind) that may be entities."""
    tokens = _TOKEN.findall(text, low, len(text) if high is None else high)
    borders = list(accumulate(map(len, tokens), initial=low))
    digits = [len(token) if token.isascii() and token.isdigit() else 0 for token in tokens]
    word = [token.isascii() and token.isalnum() for token in tokens]
    found = []
    for first, token in enumerate(tokens):
        if not word[first] and token not in "(+:":
            continue
        count = groups = letters = colons = ats = others = 0
        for last in range(first, min(first + MOST_TOKENS, len(tokens))):
            token = tokens[last]
            if borders[last + 1] - borders[first] > MOST_CHARS:
                break
            if digits[last]:
                count, groups = count + digits[last], groups + 1
            elif word[last]:
                letters += 1
                ats += token in ("at", "AT", "At") and last > first
                others += not _HEX_GROUP.fullmatch(token)
            else:
                colons, ats, others = colons + (token == ":"), ats + (token == "@"), others + (token != ":")
            if ats > 1 or count > 19 and letters == 0:
                break
            if not word[last] and token not in ")]:":
                continue
            if ats and _AT.search(text, borders[first], borders[last + 1]):
                found.append((first, last + 1, "email"))
            elif 2 <= colons <= 8 and not others:
                found.append((first, last + 1, "ip"))
            # Numbers in a table have many short groups.
            elif not letters and count >= 2 * groups:
                found += [(first, last + 1, "card")] * (13 <= count <= 19) + [(first, last + 1, "phone")] * (7 <= count <= 15)
    return borders, found


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values)) if top > -math.inf else top


class SpanModel:
    """Weights of span features, with the dynamic programs that fit and apply them."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)

    def _score(self, features: list[str]) -> float:
        return sum(map(self.weights.get, features, [0.0] * len(features)))

    def find(self, text: str, low: int, high: int, caution: float) -> list[tuple[str, int, int]]:
        """The entities of the best segmentation of ``text[low:high]``.

        An entity must beat plain text by ``caution``, in units of log odds.
        """
        borders, spans = candidates(text, low, high)
        if not spans:
            return []
        ending = defaultdict(list)
        for first, last, kind in spans:
            score = self._score(_features(text, borders[first], borders[last], kind)) - caution
            if score > 0:
                ending[last].append((score, first, kind))
        # For each border: the best score up to it after plain text and after an entity, and how it came about.
        best = [((0.0, None), (-math.inf, None))]
        for last in range(1, len(borders)):
            plain = max((best[last - 1][state][0], (last - 1, state, None)) for state in (0, 1))
            entity = (-math.inf, None)
            for score, first, kind in ending[last]:
                for state in (0, 1):
                    total = best[first][state][0] + score + state * self.weights.get("touching", 0.0)
                    if total > entity[0]:
                        entity = (total, (first, state, kind))
            best.append((plain, entity))
        at, state, found = len(borders) - 1, int(best[-1][1][0] > best[-1][0][0]), []
        while at:
            first, before, kind = best[at][state][1]
            if kind:
                found.append((kind, borders[first], borders[at]))
            at, state = first, before
        return found[::-1]

    def learn(self, lines: list[tuple[str, list[tuple[str, int, int]]]], passes: int, rate: float, shrink: float) -> None:
        """Maximise the likelihood of the lines' entities by stochastic gradient steps."""
        examples = []
        for text, entities in lines:
            borders, spans = candidates(text)
            rows = [(a, b, _features(text, borders[a], borders[b], kind), (kind, borders[a], borders[b]) in entities) for a, b, kind in spans]
            examples.append((len(borders), rows))
        rng = random.Random(1)
        for turn in range(passes):
            rng.shuffle(examples)
            for size, rows in examples:
                self._step(size, rows, rate / (1 + turn), shrink)

    def _step(self, size: int, rows: list, rate: float, shrink: float) -> None:
        scores = [self._score(row[2]) for row in rows]
        touching = self.weights["touching"]
        ending, starting = defaultdict(list), defaultdict(list)
        for (first, last, *_), score in zip(rows, scores):
            ending[last].append((first, score))
            starting[first].append((last, score))
        # Sums over all segmentations up to each border, after plain text and after an entity.
        ahead = [(0.0, -math.inf)]
        for last in range(1, size):
            entity = [_log_sum([ahead[first][0], ahead[first][1] + touching]) + score for first, score in ending[last]]
            ahead.append((_log_sum([*ahead[last - 1]]), _log_sum(entity) if entity else -math.inf))
        # And from each border on, for the same two states.
        behind = [(0.0, 0.0)] * size
        for first in range(size - 2, -1, -1):
            plain = behind[first + 1][0]
            entity = [behind[last][1] + score for last, score in starting[first]]
            behind[first] = tuple(_log_sum([plain, *(e + state * touching for e in entity)]) for state in (0, 1))
        total = _log_sum([*ahead[-1]])
        for (first, last, features, true), score in zip(rows, scores):
            enter = _log_sum([ahead[first][0], ahead[first][1] + touching])
            error = true - math.exp(min(0.0, enter + score + behind[last][1] - total))
            if abs(error) > 1e-4:
                for feature in features:
                    self.weights[feature] += rate * (error - shrink * self.weights[feature])
        followed = sum(
            math.exp(min(0.0, ahead[first][1] + touching + score + behind[last][1] - total)) for (first, last, *_), score in zip(rows, scores)
        )
        self.weights["touching"] -= rate * followed


def _digits(rng: random.Random, *sizes: int) -> list[str]:
    return ["".join(rng.choice("0123456789") for _ in range(size)) for size in sizes]


def _with_check(rng: random.Random, digits: str, valid: bool = True) -> str:
    return next(digits[:-1] + d for d in rng.sample("0123456789", 10) if passes_luhn(digits[:-1] + d) == valid)


def _name(rng: random.Random) -> str:
    return "".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randrange(2, 9)))


def _entity(rng: random.Random, kind: str) -> str:
    """A made-up entity in a spelling that plain patterns miss."""
    if kind == "email":
        local = _name(rng) + rng.choice(["", "." + _name(rng), rng.choice("._-") + _digits(rng, 2)[0]])
        at, dot = rng.choice([(" @ ", "."), ("(at)", "."), (" (at) ", "."), ("[at]", "[dot]"), (" [at] ", " [dot] "), (" (at) ", " (dot) ")])
        return local + at + dot.join([_name(rng)] * rng.randrange(1, 3) + [rng.choice(["com", "org", "de", "fr", "net", "es"])])
    if kind == "ip":
        groups = [f"{rng.randrange(1 << 16):x}" for _ in range(8)]
        cut = rng.randrange(1, 6)
        return ":".join(groups) if rng.random() < 0.5 else f"{':'.join(groups[:cut])}::{':'.join(groups[cut + 2 :])}"
    if kind == "card":
        digits = _with_check(rng, rng.choice("3456") + _digits(rng, 15)[0])
        return rng.choice([".", "/", "_", " ", "‑", " - "]).join(digits[i : i + 4] for i in range(0, 16, 4))
    area, mid, end = _digits(rng, 3, 3, 4)
    mark = rng.choice(["-", " ", ".", "‑", " "])
    return rng.choice([f"({area}) {mid}-{end}", f"({area}){mark}{mid}{mark}{end}", f"{area}{mark}{mid}{mark}{end}", f"0{area}/{mid}{end}", f"00{area[:2]} {mid} {end}{area}", f"0{area[:2]} {mid}{end}"])


def _other(rng: random.Random) -> str:
    """Made-up text with digits or signs that is no personal data."""
    a, b, c, d = _digits(rng, 2, 3, 4, 9)
    wrong = _with_check(rng, "4" + _digits(rng, 15)[0], valid=False)
    return rng.choice(
        [f"20{a}-0{b[0]}-1{b[1]}", f"1{b[0]}.0{b[1]}.20{a}", f"1{b[0]}/0{b[1]}/20{a}", f"1{b[0]}:{a}:{b[:2]}", f"{b},{c[:3]}.{a}", f"{a}.{b[0]}.{b[1]}"]
        + [wrong, " ".join(wrong[i : i + 4] for i in range(0, 16, 4)), ".".join(wrong[i : i + 4] for i in range(0, 16, 4)), d, d + a, d + b + a, c + d + b]
        + [f"978-{b[0]}-{a}-{d[:6]}-{b[1]}", f"{b}-{a}-{c}", f"1{c}-{c}", f"{a}.{c}, -{a}.{c}", f"@{_name(rng)}", f"{_name(rng)} @ {a}", f"meet (at) {_name(rng)}"]
        + [":".join(f"{rng.randrange(256):02x}" for _ in range(6)), f"{a} {b} {c} {a} {b}", f"{b} {b} {b} {b}", f"{c} {c} {c} {c} {c} {c}", f"{_name(rng)}::{_name(rng)}"]
        + [f"{b}.{b}.{b}", f"{c}-{c}", f"{a}-{a}-{a}-{a}", f"{b} {a} {c}", f"0.{d}{b}", f"{a}: {b}: {c}", f"{b}, {b}, {c}", f"{b}|{b}|{c}", f"{b}\n{b}\n{c}"]
    )


def training_lines(count: int, seed: int) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Made-up lines with the entities (kind, start, end) in them."""
    rng = random.Random(seed)
    lines = []
    for _ in range(count):
        text, entities = "", []
        for _ in range(rng.randrange(1, 4)):
            text += " ".join(_name(rng) for _ in range(rng.randrange(4))) + rng.choice([" ", " ", ": ", "\n", " (", ' "', ", "])
            if rng.random() < 0.45:
                kind = rng.choice(KINDS)
                part = _entity(rng, kind)
                entities.append((kind, len(text), len(text) + len(part)))
            else:
                part = _other(rng)
            text += part + rng.choice([" ", " ", ". ", ", ", "\n", ") ", '" ', "! "])
        lines.append((text, entities))
    return lines


@lru_cache(maxsize=1)
def fitted_model(lines: int = 3000, passes: int = 6) -> SpanModel:
    """The model after ``passes`` over so many made-up lines; the same in every process."""
    model = SpanModel()
    model.learn(training_lines(lines, 7), passes, 0.5, 0.001)
    return model
