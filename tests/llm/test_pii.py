"""Personal data against the plain patterns.  All numbers and addresses are made up."""

import random
import re

from meridian.llm import pii
from tests.llm.conftest import prose

PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", pii.is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= sum(c in "0123456789" for c in t) <= 15)}
CARD, PHONE, IP = "4111 1111 1111 1111", "+1 (202) 555-0143", "10.20.30.40"
TEXTS = ["", f"é {CARD}, {PHONE}; a.b@c.example.org", "a@b@c.de x@y @z.de ..@a.b.c-", "1.2.3.4.5.6.7.8.9 256.1.1.1 01.002.3.4",
         "4111-1111-1111-1112 4111111111111111", "+1 ++44 20 7946 0958 +(12) 1234567", f"{PHONE} {CARD}",
         "9" * 50_000, "1 " * 20_000, "a@" * 5_000, "+" + "1-" * 5_000, "٣.٣.٣.٣"]


def test_plain_spans_equal_the_patterns():
    for text in TEXTS[:7] + TEXTS[-1:]:
        expected = {k: [m.span() for m in re.finditer(p, text) if check(m[0])] for k, (p, check) in PATTERNS.items()}
        assert pii.plain_spans(text)[0] == expected, text


def test_long_runs_take_linear_time():
    for text in TEXTS[7:11]:
        pii.find([text.encode()], None)


def test_numbers_lost_in_one_run_are_found(spark, odd_docs, no_docs):
    filler = [f"word {CARD} word {PHONE} word {IP} code=7f{i}1234567890abc" for i in range(200)]
    run = f"call {PHONE} {CARD} now"
    texts = [*filler, run, "id 4111111111111112 only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(docs, pii.train(docs)).collect()}
    own = found[len(filler)]
    assert (own.n_card, own.n_phone) == (0, 0)
    assert own.spans == f"card:{run.index(CARD)}:{run.index(CARD) + len(CARD)},phone:5:{5 + len(PHONE)}"
    assert found[len(filler) + 1].spans == ""
    assert found[0].spans.count(":") == 6
    assert pii.train(odd_docs) is None and pii.find_personal_data(odd_docs, None).count() == odd_docs.count()
    assert pii.find_personal_data(no_docs, None).count() == 0


def card(seed, size):
    """An invented card number in groups of ``size`` digits."""
    digits = str(random.Random(seed).randrange(4 * 10 ** 14, 5 * 10 ** 14))
    digits += next(last for last in "0123456789" if pii.luhn(digits + last))
    return " ".join(digits[i:i + size] for i in range(0, 16, size))


def test_numbers_of_many_groups_are_found_in_one_run():
    phone = "+33 (0)6 12 34 56 78"
    model = pii.fit([f"word {phone} word {card(i, 2)} word {card(-i, 4)} word {PHONE} code=7f{i}1234567890abc"
                     for i in range(1, 300)])
    for first, second in ((phone, card(1000, 4)), (phone, card(1001, 2)), (PHONE, card(1002, 2))):
        text = f"call {first} {second} now"
        end = 5 + len(first)
        assert pii.find([text.encode()], model)[-1] == (f"card:{end + 1}:{end + 1 + len(second)},phone:5:{end}",), text
    zeros = "0" * 30 + "1.2.3.4"
    assert ("ip", 4, 4 + len(zeros)) in [span for span, _ in pii.propose(f"999.{zeros}")]


def test_long_runs_are_judged_in_linear_time():
    model = pii.fit([f"word {CARD} word {PHONE} code=7f{i}1234567890abc" for i in range(50)])
    for text in TEXTS[7:11]:
        pii.find([text.encode()], model)
    for text in ("a dot " * 20_000, "a at " * 20_000, " " * 50_000, "a at b" + " dot b" * 20_000, "( " * 20_000):
        list(pii.propose_addresses(text))


def test_national_numbers_and_altered_addresses_are_found():
    model = pii.fit([f"{prose(i, 30)} at {prose(-i, 3)}. And {card(i, 4)} word {PHONE} to us.{i}@mail{i}.example.com. "
                     f"Then code=7f{i}1234567890abc" for i in range(1, 300)])
    for kind, own in (("phone", "(202) 555-0143"), ("phone", "202-555-0187"), ("email", "name [at] host.org"),
                      ("email", "jane dot doe at host dot org"), ("email", "name @ host . org")):
        text = f"{prose(900, 9)} {own}. Then more"
        start = text.index(own)
        assert pii.find([text.encode()], model)[-1] == (f"{kind}:{start}:{start + len(own)}",), text
    for text in ("We met at noon. Then on 2019-12-31 we left", "from 12 500 000 to 1990-2000", "He works at google.com now",
                 "look at node.js and stay", "arrive at home. then leave", "coordinates 48.8566 2.3522"):
        assert pii.find([text.encode()], model)[-1] == ("",), text
