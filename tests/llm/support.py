"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import product

VOCABULARY = ["".join(parts) for parts in product("bdfgklmnprstvz", "aeiou", repeat=2)]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(VOCABULARY) + "x"
    return " ".join(words)


def create_documents_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def add_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal or output columns."""
    names = "id row kept score cell count group component spans start length host rule part".split()
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in [*names, "dotted.name"]]
    )


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
