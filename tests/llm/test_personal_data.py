"""Personal data against Python's regular expressions. All names, numbers and
secrets here are made up for the tests."""

import random
import re
import time

from xmlyard.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def plainly(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if holds(k, m[0])]


def spans(spark, texts, **options):
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = personal_data.with_spans(rows, **options).select("n", "spans").collect()
    return [[tuple(s) for s in r["spans"]] for r in sorted(found)]


def test_certain_kinds_equal_plain_search(spark):
    rnd = random.Random(5)
    parts = ["@", "a", "b.", "1", "55", "-", " ", "+", "(", ")", ".", "é", "😀", "_", "4111 1111 1111 1111", "a@b.cd", "1.2.3.4", "+1 555 222 33 44"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(60))) for _ in range(3000)] + [None, ""]
    found = spans(spark, texts, kinds=personal_data.CERTAIN)
    assert [[s[:3] for s in row] for row in found] == [plainly(t) for t in texts]


def test_values_are_what_stands_there(spark):
    text = "é😀 mail ann@site.org from 10.0.0.1"
    for kind, start, end, score, value in spans(spark, [text])[0]:
        assert text[start:end] == value and 0.5 <= score <= 1


def test_other_kinds_need_a_checksum_or_a_word(spark):
    texts = [
        "pay to GB82 WEST 1234 5698 7654 32 now", "pay to GB82 WEST 1234 5698 7654 33 now",
        "token = a1b2c3d4e5f6a7b8c9d0e1f2", "part a1b2c3d4e5f6a7b8c9d0e1f2", "SSN 123-45-6789", "item 123-45-6789",
    ]
    assert [[s[0] for s in row] for row in spans(spark, texts)] == [["iban"], [], ["secret"], [], ["ssn"], []]


def test_long_texts_take_time_in_proportion(spark):
    started = time.time()
    texts = ["x" * 500_000 + "@", "1" * 500_000, "a@b" + ".c" * 200_000, "me@site.org " * 30_000, "+1" + " " * 300_000 + "x"]
    assert [len(row) for row in spans(spark, texts, kinds=personal_data.CERTAIN)] == [0, 0, 1, 30_000, 0]
    assert time.time() - started < 60


def test_odd_rows(odd_docs, no_docs):
    assert personal_data.with_spans(odd_docs).count() == odd_docs.count()
    assert personal_data.with_spans(odd_docs, into="score").columns == odd_docs.columns
    assert personal_data.with_spans(no_docs).collect() == []
