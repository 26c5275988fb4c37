"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the plain cases.  They take the longest run of characters and drop it
when it fails a check, so a phone number followed by a card number is lost as a whole.
Generators therefore also propose every shorter span that could be one, overlapping and
far too many.  Gradient-boosted trees judge each proposal by its format and surroundings,
and the best proposals above a calibrated threshold are added.

Numbers in national form, without a country code, and addresses with spaced or spelt-out at
signs and dots match no fixed pattern.  Generators propose them too, and the trees learn
them from confirmed numbers and addresses that are rewritten in those ways.

The trees learn from the data itself.  Spans that the fixed patterns confirm are examples;
every other proposal that overlaps a confirmed span, or that lies inside a longer code, is
a counterexample.  Proposals in runs that the patterns dropped are left out of training.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from meridian.llm.learning import BoostedTrees
from meridian.llm.texts import map_texts, read_corpus_table, sampled_texts

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits can only match from its first digit, so later starts are not tried.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What proposals are cut from: runs of digit groups with single separators.
NUMBER_RUN = re.compile(r"\+?\(?[0-9](?:[\x20().-]{0,2}[0-9])+")
GROUP = re.compile(r"[0-9]+")
# An address whose signs are spaced, bracketed or spelt out.  White space is read once, from
# its start; names are read backwards from the at sign.
AT = re.compile(r"(?<!\s)\s*+(?:@|[\[({<]\s*+(?:at|@)\s*+[\])}>]|(?<=\s)at(?=\s))\s*+", re.I)
DOT = re.compile(r"\s*+(?:\.|[\[({<]\s*+(?:dot|\.)\s*+[\])}>]|(?<=\s)dot(?=\s))\s*+", re.I)
LABEL = re.compile(r"[A-Za-z0-9-]+")
NAME_BACKWARDS = re.compile(r"[A-Za-z0-9._%+-]++(?:(?:\s++(?:tod|\.)\s++|\s*+[\])}>]\s*+(?:tod|\.)\s*+[\[({<]\s*+)"
                            r"[A-Za-z0-9._%+-]++)*+", re.I)
AT_FORMS = ("@", " @ ", " at ", " [at] ", "[at]", " (at) ", "(at)", " AT ")
DOT_FORMS = (".", ".", " . ", " dot ", " [dot] ", "[dot]", " (dot) ", "(dot)", " DOT ")
ORDINARY = ("{y}-{m:02}-{d:02}", "{d:02}.{m:02}.{y}", "{y}-{m:02}-{d:02} {d:02}", "{d} {m} {y} {n}", "{m} {n:03} {k:03}",
            "{n} {k:03} {n:03}", "{y}-{y}", "{y} {n} {k}", "{y}", "{n}", "{d}.{k:03}{m} {m}.{n:03}{d}", "{n}.{k:03} {d}.{n:03}{m}")
MOST_DIGITS = 19  # of a card number; phone numbers have fewer
BLOCK = 20_000  # proposals judged at once
SAMPLE = 3000
SURE = 0.99

Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(GROUP.findall(text))


def is_ip(text: str) -> bool:
    return all(len(p) <= 3 and int(p) <= 255 for p in (part.lstrip("0") or "0" for part in text.split(".")))


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def is_phone(text: str) -> bool:
    return 8 <= len(digits_of(text)) <= 15


def email_spans(text: str) -> list[Span]:
    """Addresses from left to right, found from their at signs."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            free = match.end()
            spans.append((start, free))
        at = text.find("@", match.end() if match else at + 1)
    return spans


def plain_spans(text: str) -> tuple[dict[str, list[Span]], list[Span]]:
    """Spans that match a fixed pattern and pass its check, by kind; and the runs that fail."""
    found, dropped = {"email": email_spans(text)}, []
    for kind, pattern, check in (("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, is_phone)):
        found[kind] = []
        for match in pattern.finditer(text):
            (found[kind] if check(match[0]) else dropped).append(match.span())
    return found, dropped


def _kind_of_character(text: str, place: int) -> int:
    """0 for white space or the text's edge, 1 for a letter, 2 for a digit, 3 for others."""
    if not 0 <= place < len(text) or text[place].isspace():
        return 0
    return 1 if text[place].isalpha() else 2 if text[place].isdigit() else 3


def propose(text: str) -> Iterator[tuple[tuple[str, int, int], list[float]]]:
    """Every span that could be a number of some kind, as (kind, start, end), with its features.

    Spans grow from each digit group until they hold more digits than any number has, so
    they overlap heavily.  Only addresses may have more, as zeros in front of their four
    parts.  The digits left over on both sides tell whether a span cuts into another number.
    What fails its kind's check (a card's sum, an address part over 255) is never
    proposed.
    """
    for run in NUMBER_RUN.finditer(text):
        groups = [(run.start() + g.start(), run.start() + g.end()) for g in GROUP.finditer(run[0])]
        before, every = 0, sum(end - start for start, end in groups)
        for i, (start, stop) in enumerate(groups):
            digits = 0
            for j in range(i, len(groups)):
                end = groups[j][1]
                digits += end - groups[j][0]
                if digits > MOST_DIGITS and j - i > 3:
                    break
                if j - i != 3 and not 8 <= digits <= MOST_DIGITS:
                    continue
                own = text[start:end]
                first = start - (text[start - 1:start] == "(" and ")" in own)
                first -= text[first - 1:first] == "+"
                kinds = [("ip", start)] if IP.fullmatch(own) and is_ip(own) else []
                kinds += [("card", start)] if 16 <= digits <= MOST_DIGITS and is_card(own) else []
                kinds += [("phone", first)] if 8 <= digits <= 15 else []
                lengths = [b - a for a, b in groups[i:j + 1]] if kinds else []
                for kind, begin in kinds:
                    yield (kind, begin, end), [
                        KINDS.index(kind), digits, len(lengths), lengths[0], lengths[-1],
                        max(lengths), end - begin, text[begin] == "+", own.count("("), own.count("."), own.count(" "),
                        own.count("-"), before, every - before - digits,
                        _kind_of_character(text, begin - 1), _kind_of_character(text, end)]
            before += stop - start


def _kind_of_sign(sign: str) -> int:
    """0 for a bare sign, 1 with space behind it only, 2 with space before it, 3 spelt out, 4 in brackets."""
    bare = sign.strip()
    if len(bare) > 1:
        return 3 if bare.isalpha() else 4
    return 0 if sign == bare else 2 if sign[0].isspace() else 1


def propose_addresses(text: str) -> Iterator[tuple[tuple[str, int, int], list[float]]]:
    """Every span that could be an e-mail address with altered signs, and its features.

    A domain may end at each of its dots, as a sentence may go on behind it.  The features
    describe the signs, and whether the name could be an ordinary word.
    """
    signs, backwards, free = list(AT.finditer(text)), None, 0
    for sign, stop in zip(signs, [*(s.start() for s in signs[1:]), len(text)]):
        ends, dots, label = [], [], LABEL.match(text, sign.end(), stop)
        while label:
            ends.append(label)
            dot = DOT.match(text, label.end(), stop)
            label = LABEL.match(text, dot.end(), stop) if dot else None
            if label:
                dots.append(_kind_of_sign(dot[0]))
        if dots:
            backwards = backwards or text[::-1]
            name = NAME_BACKWARDS.match(backwards, len(text) - sign.start(), len(text) - free)
            at = _kind_of_sign(sign[0])
            most = 0
            for i, last in enumerate(ends[1:] if name else []):
                most = max(most, dots[i])
                yield ("email", len(text) - name.end(), last.end()), [
                    at, dots[0], dots[i], most, dots[i + 1] if i + 1 < len(dots) else -1, name[0].isalpha(),
                    last[0].isalpha() and 2 <= len(last[0]) <= 6, last[0][0].isupper() and not last[0].isupper()]
        free = sign.end()


class PiiModel:
    """Judges proposals; ``limits`` holds the lowest accepted score of each kind.

    Numbers and addresses have trees of their own, or none where the data confirmed nothing.
    """

    def __init__(self, trees: BoostedTrees | None, address_trees: BoostedTrees | None, limits: dict[str, float]):
        self.judges = [(propose, trees), (propose_addresses, address_trees)]
        self.limits = limits

    def more_spans(self, text: str, known: dict[str, list[Span]]) -> dict[str, list[Span]]:
        """Accepted proposals that touch no known span nor each other, the best first."""
        more: dict[str, list[Span]] = {kind: [] for kind in KINDS}
        taken = bytearray(len(text))
        for start, end in (span for own in known.values() for span in own):
            taken[start:end] = b"\1" * (end - start)
        sure = []
        for generate, trees in self.judges:
            free = (proposal for proposal in generate(text) if taken.find(1, *proposal[0][1:]) < 0)
            for block in batched(free if trees else (), BLOCK):
                scores = trees.predict(np.array([row for _, row in block], np.float64)).tolist()
                sure += [(score, span) for score, (span, _) in zip(scores, block) if score >= self.limits[span[0]]]
        for _, (kind, start, end) in sorted(sure, key=lambda own: -own[0]):
            if taken.find(1, start, end) < 0:
                taken[start:end] = b"\1" * (end - start)
                more[kind].append((start, end))
        return more


def national_forms(number: str) -> list[str]:
    """A phone number with country code as it is written inside its country.

    None for a number without separators, which does not tell where its country code ends.
    """
    country, *groups = GROUP.findall(number)
    if len(groups) > 1 and groups[0] == "0":
        groups[:2] = ["0" + groups[1]]
    elif groups and country != "1":
        groups[0] = "0" + groups[0]
    if len(groups) < 2 or not is_phone("".join(groups)):
        return []
    return [f"({groups[0]}) {'-'.join(groups[1:])}", f"({groups[0]}) {' '.join(groups[1:])}",
            *(sign.join(groups) for sign in " -.")]


def altered_address(address: str, random: np.random.Generator) -> str:
    """An e-mail address with other at signs and dots, and as few as two parts of its domain."""
    name, domain = address.split("@")
    parts = domain.split(".")
    parts = parts[random.integers(0, len(parts) - 1):]
    at, dot = AT_FORMS[random.integers(len(AT_FORMS))], DOT_FORMS[random.integers(len(DOT_FORMS))]
    if at == "@" and dot == ".":
        at = " @ "
    if at.strip().isalpha() and dot == "." and name.isalpha():
        dot = " dot "  # "look at host.org" is no address
    return (name.strip(".").replace(".", dot) if random.integers(2) else name) + at + dot.join(parts)


def address_examples(texts: list[str], seed: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of address proposals: confirmed addresses, altered where they stand,
    are right; what else is proposed there, in the texts as they are and in sentences that
    something happens at a site is wrong."""
    random = np.random.default_rng(seed)
    features, labels = [], []
    for text in texts:
        known = email_spans(text)
        for (_, start, end), row in propose_addresses(text):
            if all(end <= a or b <= start for a, b in known):
                features.append(row)
                labels.append(0)
        for start, end in known * 4:
            before, own = text[max(0, start - 60):start], altered_address(text[start:end], random)
            for (_, a, b), row in propose_addresses(before + own + text[end:end + 60]):
                features.append(row)
                labels.append((a, b) == (len(before), len(before) + len(own)))
        words = [word for word in text[:5000].split() if word.isalpha()]
        for start, end in known * 2 if len(words) > 3 else ():
            one, other, last = (words[random.integers(len(words))] for _ in range(3))
            site = text[start:end].partition("@")[2]
            for plain in (f"{one} {other} at {site} {last}", f"{one} {other} at {one}.{last[:3]} {last}", f"{one} at {other}. {last}"):
                for _, row in propose_addresses(plain):  # ordinary sentences about places and sites
                    features.append(row)
                    labels.append(0)
    return np.array(features, np.float64), np.array(labels, np.float64)


def examples(texts: list[str], seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of proposals, made from numbers that the fixed patterns confirm.

    Confirmed numbers are set side by side, as they stand when the patterns lose them:
    the proposals that recover one of them are right, all others wrong.  Half of the phone
    numbers are in national form, and dates, amounts and counts stand between.  Wrong are also proposals
    in texts in which nothing is confirmed or dropped but digits stand inside codes.
    """
    random = np.random.default_rng(seed)
    confirmed, features, labels = [], [], []
    for text in texts:
        found, _ = plain_spans(text)
        numbers = [(kind, a, b) for kind in KINDS[1:] for a, b in found[kind]]
        confirmed += [(kind, text[a:b]) for kind, a, b in numbers]
        for (_, start, end), row in propose(text):
            if 1 in row[-2:] and all(end <= a or b <= start for _, a, b in numbers):
                features.append(row)
                labels.append(0)
    for _ in range(min(4000, 4 * len(confirmed))):
        text, right = "", set()
        for kind, number in (confirmed[i] for i in random.integers(0, len(confirmed), random.integers(1, 4))):
            if random.integers(4) == 0:
                y, m, d, n, k = random.integers((1900, 1, 1, 1, 0), (2100, 13, 29, 1000, 1000)).tolist()
                text += " " + ORDINARY[random.integers(len(ORDINARY))].format(y=y, m=m, d=d, n=n, k=k)
            forms = national_forms(number) if kind == "phone" and random.integers(2) else []
            number = forms[random.integers(len(forms))] if forms else number
            text += (" ", " ", ", ", " x ")[random.integers(4)]
            right.add((kind, len(text), len(text) + len(number)))
            text += number
        text += ("", "", ".", ",")[random.integers(4)]
        for span, row in propose(text + " "):
            features.append(row)
            labels.append(span in right)
    return np.array(features, np.float64), np.array(labels, np.float64)


def fit_trees(x: np.ndarray, y: np.ndarray, kinds: np.ndarray) -> tuple[BoostedTrees | None, dict[str, float]]:
    """Trees, and for each kind the lowest score from which held-back examples are surely right."""
    if len(set(y.tolist())) < 2:
        return None, {}
    held = np.arange(len(y)) % 4 == 0
    trees = BoostedTrees.fit(x[~held], y[~held])
    scores, limits = trees.predict(x[held]), {}
    for number in set(kinds.tolist()):
        own = kinds[held] == number
        order = np.argsort(-scores[own], kind="stable")
        right = y[held][own][order].cumsum() / np.arange(1, own.sum() + 1)
        sure = np.flatnonzero(right >= SURE)
        limits[KINDS[int(number)]] = max(0.5, scores[own][order][sure[-1]]) if len(sure) else 2.0
    return trees, limits


def fit(texts: list[str]) -> PiiModel | None:
    """Fit the trees and the limits; None if the texts confirm no number and no address."""
    x, y = examples(texts)
    trees, limits = fit_trees(x, y, x[:, 0] if len(x) else y)
    x, y = address_examples(texts)
    address_trees, more = fit_trees(x, y, np.zeros(len(y)))
    return PiiModel(trees, address_trees, dict.fromkeys(KINDS, 2.0) | limits | more) if trees or address_trees else None


def train(docs: DataFrame, sample: int = SAMPLE) -> PiiModel | None:
    """Fit the model on at most ``sample`` documents with numbers or at signs; None if there are none."""
    return fit([t.decode("utf-8", "replace") for t in sampled_texts(docs, "[0-9]{3}|@", sample)])


def _joined(found: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(found[kind]))


def find(texts: list[bytes], model: PiiModel | None):
    """Counts, digest and spans of a list of whole texts."""
    rows = []
    for content in texts:
        text = content.decode("utf-8", "replace")
        plain, _ = plain_spans(text)
        every = plain
        if model is not None:
            more = model.more_spans(text, plain)
            every = {kind: plain[kind] + more[kind] for kind in KINDS}
        rows.append((*(len(plain[kind]) for kind in KINDS), hashlib.sha256(_joined(plain).encode()).hexdigest(),
                     _joined(every)))
    return list(zip(*rows))


def find_personal_data(docs: DataFrame, model: PiiModel | None) -> DataFrame:
    """Personal data in every whole text.

    Returns one row per input row: doc_id; n_email, n_ip, n_card and n_phone, the spans that
    the fixed patterns confirm; base_sha256, the digest of those spans; and spans, all spans
    with those the model adds.  Spans are written kind:start:end in code points, the end
    exclusive, joined by commas in the order of kind and start.  Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = {**{f"n_{kind}": "bigint" for kind in KINDS}, "base_sha256": "string", "spans": "string"}
    return map_texts(docs, columns, lambda texts: find(texts, shared.value))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the documents table."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_personal_data(docs, train(docs))
