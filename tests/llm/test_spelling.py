"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from wanderlog.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(words, min_length, min_count, ratio):
    n = {w: k for w, k in Counter(words).items() if len(w) >= min_length and k >= min_count}
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    letters = "abeéÿz"
    words = []
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.randint(3, 7)))
        words += [word] * rng.choice([1, 2, 9, 60])
        for _ in range(4):
            at = rng.randrange(len(word))
            changed = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1:]
            words += [changed] * rng.choice([1, 2, 3, 12])
    rows = spark.createDataFrame([(w, 1) for w in words] + [(None, 1), ("", 1)] + [("a-b-c-d", 1)] * 9, "word string, n int")
    found = spelling_variants(rows, min_length=4, min_count=2, ratio=3).collect()
    want = expected(words, 4, 2, 3)
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert any(form and root != form for _, form, root, *_ in want)


def test_runs_keep_accents_and_lower_only_ascii(spark, docs_of):
    docs = docs_of(["Été ÉTÉ, x2y\nŒuvre", None, "", "l'Eau×9"])
    assert [tuple(r) for r in letter_runs(docs).collect()] == [
        (0, "Été"), (0, "ÉtÉ"), (0, "x"), (0, "y"), (0, "uvre"), (3, "l"), (3, "eau×")]


def test_nothing_to_compare(spark, docs_of):
    assert spelling_variants(letter_runs(docs_of([None, "one two"]))).collect() == []
