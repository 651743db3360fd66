"""Made-up texts and awkward rows for the tests."""

import random

WORDS = "river stone green walk under bright seven paper window salt morning copper quiet ladder north engine".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words in lines of twelve."""
    rnd = random.Random(seed)
    words = [rnd.choice(WORDS) + rnd.choice(["", "s", "ly", "ed", "er"]) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


#: Nulls everywhere, empty and very long texts, repeated rows, one id with two texts.
ODD_ROWS = [
    (1, prose(1, 60), "a"), (1, prose(1, 60), "a"), (1, prose(2, 60), None), (2, None, "a"), (3, "", "b"), (4, " \n\t ", None),
    (None, prose(1, 60), "a"), (None, None, None), (5, "word", "b"), (6, prose(3, 30_000), "b"), (7, "x" * 50_000, "b"),
    (8, "\u4e2d\u6587\U0001f600 \x00 \u0301", "b"), (-9, prose(1, 60), "c"),
]
#: Columns that operators use or return themselves.
CLASHING = ["score", "id", "text_key", "keys", "shard", "slot", "site", "group", "label", "cut_lines", "component_id", "n_words", "host", "part"]
