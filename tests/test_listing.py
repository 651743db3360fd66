"""Storage listings against a plain walk through the folders."""

import os

from xmlyard.sources import listing


def test_everything_is_listed_with_totals(spark, scratch):
    files = {"a/b/c/deep.xml": 5, "a/b/.hidden": 3, "a/_temporary": 2, "a/zero": 0, "top file é.xml": 7, "A/zero": 0}
    for name, size in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}") or scratch, exist_ok=True)
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(b"x" * size)
    os.makedirs(f"{scratch}/empty/inner")
    folders = {os.path.relpath(f"{d}/{n}", scratch) for d, names, _ in os.walk(scratch) for n in names}
    below = {f: [size for name, size in files.items() if name.startswith(f"{f}/")] for f in folders}
    expected = [(name, False, size, None) for name, size in files.items()] + [(f, True, sum(s), len(s)) for f, s in below.items()]
    assert sorted(tuple(r) for r in listing.list_storage_tree(spark, scratch).collect()) == sorted(expected)


def test_an_empty_folder(spark, scratch):
    assert listing.list_storage_tree(spark, f"file:{scratch}/").collect() == []
