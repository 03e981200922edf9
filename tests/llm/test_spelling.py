"""Spelling variants against a brute-force comparison of all words, on made-up words."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from clickscope.llm import spelling

SCHEMA = "word string, n long, key string"


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def brute_force(words):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 7).items() if c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.fixture(scope="module")
def words():
    rng = random.Random(5)
    base = ["".join(rng.choices("aabcdéÿ", k=rng.randint(7, 10))) for _ in range(25)]
    out = [None, None, "", "short", "short", "once-only"]
    for w in base:
        out += [w] * rng.choice([2, 30, 400])
        for _ in range(12):
            i = rng.randrange(len(w))
            new = rng.choice([w[:i] + w[i + 1 :], w[:i] + rng.choice("abcé") + w[i:], w[:i] + rng.choice("abcé") + w[i + 1 :]])
            out += [new] * rng.choice([1, 2, 3, 20])
    # A chain of forms, two neighbours of equal count, and letters that repeat.
    out += ["chained" + "x" * k for k, c in enumerate((2000, 200, 20, 2)) for _ in range(c)]
    return out + ["tiebreak"] * 2 + ["tiebreab"] * 20 + ["tiebreac"] * 20 + ["aaaaaaa"] * 2 + ["aaaaaaaa"] * 2 + ["z" * 3000] * 2


def test_groups_equal_brute_force(spark, words):
    rows = spark.createDataFrame([(w, 1, "k") for w in words], SCHEMA).repartition(4)
    found = [tuple(r) for r in spelling.group_spellings(rows).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(words)


def test_empty_vocabulary(spark):
    found = spelling.group_spellings(spark.createDataFrame([("shrt", 1, None)], SCHEMA))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"] and not found.count()


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Ünder-STANDING x1abcdefg ÀBCDEFGH"), (2, None), (3, "")], "doc_id long, text string")
    assert {tuple(r) for r in spelling.words_in(docs).collect()} == {(1, "standing"), (1, "abcdefg"), (1, "Àbcdefgh")}


def test_neighbours_are_written_out_once():
    own = spelling.reduced_keys(pa.array(["abcabca", "abcabc"])).to_pylist()
    longer, shorter = spelling.neighbour_keys(pa.array(["abcabca", "abcabc"])).to_pylist()
    assert longer[0] == own[0] and shorter[0] == own[1]
    assert longer.count(own[1]) == 1 and own[0] not in shorter
    (same,) = spelling.neighbour_keys(pa.array(["aaaaaaa"])).to_pylist()
    assert len(same) == len(set(same))
