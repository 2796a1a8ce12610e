from collections import Counter

from batchwise.jobs.products import join_misspelled_names
from batchwise.operators.spellings import spelled_products


def near(a: str, b: str) -> bool:
    """One edit apart, found by making every edit of a."""
    if a == b or any(c.isdigit() for c in a + b) or max(len(a), len(b)) < 4:
        return False
    def shorter(w):
        return {w[:i] + w[i + 1:] for i in range(len(w))}

    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return b in shorter(a) or a in shorter(b) or replaced or b in swaps


def products(names: list[str]) -> dict[str, str]:
    weight = Counter(word for name in names for word in set(name.split(" ")))

    def end(word: str) -> str:
        heavy = [w for w in weight if near(word, w) and weight[w] >= 10 * weight[word]]
        return end(min(heavy, key=lambda w: (-weight[w], w))) if heavy else word

    return {name: " ".join(map(end, name.split(" "))) for name in names}


# Names and typing errors made up for this test.
NAMES = (
    ["green basket"] * 120 + ["green baskot"] * 11 + ["grene baskoti", "gren basket", "greeen  Basket"]
    + ["tea 1kg"] * 30 + ["tea 2kg", "teas 1kg", "tee 1kg"] + ["cart"] * 10 + ["card"] * 10 + ["carx", "xart", "", "é" * 300]
)


def test_products_equal_a_comparison_of_all_pairs(spark):
    rows = spark.createDataFrame([(name, 1.0) for name in NAMES] + [(None, 5.0)], "name string, value double")
    clean = [" ".join(name.lower().split()) for name in NAMES]
    got = {row["spelling"]: row["product"] for row in spelled_products(rows).collect()}
    assert got == products(clean)
    assert got["grene baskoti"] == "green basket"  # by way of 'baskot'


def test_totals_by_product(spark):
    rows = spark.createDataFrame([("cable", 1.0)] * 20 + [("calbe", None), ("calbe", 4.0)], "name string, value double")
    assert [tuple(row) for row in join_misspelled_names(rows).collect()] == [("cable", 2, 22, 2, 24.0)]
    assert join_misspelled_names(rows.limit(0)).count() == 0
