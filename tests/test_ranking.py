import math
import random

from tidemark.operators.ranking import rank_within


def test_rank_within_matches_sorting(spark):
    rnd = random.Random(3)
    # One hot group holding most rows, like a hot key.
    rows = [("hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None]), rnd.randint(0, 50)) for _ in range(600)]
    df = spark.createDataFrame(rows, "g string, v int")
    ranked = rank_within(df, ["g"], ["v"], partitions=5).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append((r._rank, r.v))
    for g, items in by_group.items():
        items.sort()
        assert [k for k, _ in items] == list(range(1, len(items) + 1))
        assert [v for _, v in items] == sorted(v for gg, v in rows if gg == g)
