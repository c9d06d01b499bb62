import random

import pytest

# Made-up rows with nulls, empty texts, ties, repeated rows and a very long text.
WORDS = "alpha beta gamma delta red green blue one two three four five six seven eight nine".split()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with an extra column whose name the operators use themselves."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choices(WORDS, k=n))
    shared = text(70)
    rows = [(i, text(rng.randint(1, 150)), f"s{i % 3}") for i in range(40)]
    rows += [(100 + i, f"{text(20)}\n{shared} {text(i)}", "s0") for i in range(6)]
    rows += [(200 + i, rows[3][1], None) for i in range(5)]
    rows += [(300, None, "s1"), (301, "", "s1"), (302, " \t\n", None), (303, text(6000), "s2"), (304, "Ünï çödé", "s2")]
    rows += [rows[0], rows[0], (None, "no id here", "s1"), (None, None, None)]
    return spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, source string, size int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
