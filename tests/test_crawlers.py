"""Compare the co-click graph of randomly overlapping crawler sessions with a dense adjacency matrix."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotrank.operators import giants
from slotrank.operators.bit_counters import WORD_BITS, BitCounters
from slotrank.operators.co_clicks import CoClickGraph
from slotrank.sources.staging import stage
from tests.support import collect_row_counts


class CrawlerSessions:
    """Test sessions, stored as arrays of item IDs in click order, and the candidate items to score for each."""

    def __init__(self, spark, sessions, candidates):
        self.sessions, self.wanted = sessions, candidates
        self.clicks, self.asked = (
            self._table(spark, item_lists) for item_lists in (sessions, candidates)
        )
        click_matrix = np.zeros(
            (len(sessions), 1 + np.concatenate([*sessions, *candidates]).max()),
            np.float32,
        )
        for row, items in zip(click_matrix, sessions):
            row[items] = 1
        self.weights = (click_matrix.T @ click_matrix).astype(int)
        np.fill_diagonal(self.weights, 0)

    @staticmethod
    def _table(spark, item_lists):
        pdf = pd.DataFrame(
            {
                "n": np.repeat(range(len(item_lists)), list(map(len, item_lists))),
                "item": np.concatenate(item_lists),
            }
        )
        columns = (
            "string(n) AS session_id",
            "format_string('%05d', item) AS item_id",
            "index AS timestamp",
            "1 AS step",
        )
        return stage(
            spark.createDataFrame(pdf.reset_index()).selectExpr(
                "1 AS is_train", *columns
            ),
            "crawl",
        )

    def check_scores(self, graph):
        actual = graph.earliest_link_weights(
            self.asked.drop("timestamp", "step")
        ).collect()
        assert sorted(
            (int(row.session_id), int(row.item_id), row.sv2v_score) for row in actual
        ) == [
            (session, item, edge_weights[edge_weights > 0][0])
            for session, (clicked, candidates) in enumerate(
                zip(self.sessions, self.wanted)
            )
            for item in np.unique(candidates)
            if (edge_weights := self.weights[item, clicked]).any()
        ]

    def check_degrees(self, graph):
        expected = [
            (item, n)
            for item, n in enumerate(np.count_nonzero(self.weights, axis=1))
            if n
        ]
        assert (
            sorted((int(item), degree) for item, degree in graph.degrees().collect())
            == expected
        )

    def check_partners(self, graph):
        top_neighbours = np.argsort(-self.weights, kind="stable")[:, :10]
        assert sorted(
            tuple(map(int, row)) for row in graph.top_partners(10).collect()
        ) == [
            (item, rank + 1, neighbour, self.weights[item, neighbour])
            for (item, rank), neighbour in np.ndenumerate(top_neighbours)
            if self.weights[item, neighbour]
        ]


CRAWL_CHECKS = [
    CrawlerSessions.check_scores,
    CrawlerSessions.check_degrees,
    CrawlerSessions.check_partners,
]


@settings(deadline=None, database=None)
@given(
    st.integers(0, 1000),
    st.integers(0, 40),
    st.sampled_from([0.01, 0.5, 1]),
    st.sampled_from([1, 3, 11, 500]),
)
def test_bit_sliced_counters_match_integer_counters(seed, n_bitmaps, density, k):
    rng = np.random.default_rng(seed)
    counters = BitCounters(5, 3)
    expected = np.zeros((5, 3 * WORD_BITS), int)
    for _ in range(n_bitmaps):
        rows = np.flatnonzero(rng.random(5) < 0.6)
        column_mask = rng.random(3 * WORD_BITS) < density
        bitmap = np.packbits(column_mask, bitorder="little").view(np.int64)
        counters.add(rows, np.flatnonzero(bitmap), bitmap[bitmap != 0])
        expected[rows] += column_mask
    top_k = np.ndenumerate(np.argsort(-expected, kind="stable")[:, :k])
    assert list(zip(*counters.highest(k))) == [
        (row, col, expected[row, col]) for (row, _), col in top_k if expected[row, col]
    ]
    assert counters.n_positive().tolist() == np.count_nonzero(expected, axis=1).tolist()


def test_sparse_crawlers_across_many_chunks_with_regular_sessions(spark, monkeypatch):
    """Most edges are found late in a crawler's click sequence, or not at all. Item 0 is in a third of regular sessions."""
    small_limits = {
        "GIANT_CHUNK_WORDS": 1,
        "ITEM_CHUNK_WORDS": 9,
        "BLOCK_CLASSES": 300,
        "SEARCH_BRANCHES": 3,
    }
    for name, value in {**small_limits, "_CHUNK_FILL": 1.5}.items():
        monkeypatch.setattr(giants, name, value)
    rng = np.random.default_rng(0)
    sessions = [
        rng.choice(2000, rng.integers(6, 29), replace=False) for _ in range(150)
    ]
    sessions += [
        np.unique(rng.integers(2000, size=3) * [1, 1, index % 3 > 0])
        for index in range(900)
    ]
    crawl = CrawlerSessions(
        spark,
        sessions,
        [[0, items[0], items[-1], *rng.integers(2100, size=12)] for items in sessions],
    )
    graph = CoClickGraph(crawl.clicks, giant_items=5)
    for check in CRAWL_CHECKS:
        check(crawl, graph)


@pytest.fixture(scope="module")
def crawls(spark):
    """Build datasets of 60 and 600 crawlers. Each crawler clicks 300 of 3,000 items and has 25 candidates to score."""
    rng = np.random.default_rng(0)
    return [
        CrawlerSessions(
            spark,
            [rng.choice(3000, 300, replace=False) for _ in range(n)],
            rng.integers(3050, size=(n, 25)),
        )
        for n in (60, 600)
    ]


@pytest.mark.parametrize("check", CRAWL_CHECKS)
def test_row_counts_scale_at_most_linearly_with_crawler_count(spark, crawls, check):
    small_counts, large_counts = (
        collect_row_counts(spark, lambda: check(crawl, CoClickGraph(crawl.clicks)))
        for crawl in crawls
    )
    assert sum(large_counts) < 11 * sum(small_counts)
    assert 600 * 300 <= max(large_counts) <= 2 * 600 * 300
