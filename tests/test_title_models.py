"""Title ranks and recommendations compared with plain versions on made-up reads."""

import pytest

from panelflow.operators.graph import title_transition_rank


def test_ranks_equal_plain_power_iteration(spark):
    walks = ["abca", "abd", "cad", "ee", "bd", "f", "acd", "ba"]
    rows = [("u", str(s), i, title) for s, walk in enumerate(walks) for i, title in enumerate(walk)]
    reads = spark.createDataFrame(rows, "user_id string, session_id string, episode_index_in_session int, webtoon_id string")
    titles = sorted(set("".join(walks)))
    steps = [(x, y) for walk in walks for x, y in zip(walk, walk[1:]) if x != y]
    score = {t: 1 / len(titles) for t in titles}
    for _ in range(300):
        fresh = dict.fromkeys(titles, 0.15 / len(titles))
        for t in titles:
            after = [y for x, y in steps if x == t] or titles
            for y in after:
                fresh[y] += 0.85 * score[t] / len(after)
        score = fresh
    found = {r.webtoon_id: r.score for r in title_transition_rank(reads).collect()}
    assert found == pytest.approx(score, abs=1e-9)
