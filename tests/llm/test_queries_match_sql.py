"""Compare query results with reference SQL for the columns that can be computed in SQL."""

import pytest

from flowtally.llm import queries, queries_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query, others, sql",
    [
        (
            queries.url_verdicts,
            ["verdict", "trust", "distrust"],
            queries_sql.MATCHING_URL_RULES,
        ),
        (queries.language_model_scores, ["score"], queries_sql.ADD_ONE_SCORES),
        (queries.source_mix, ["taken", "source"], queries_sql.SOURCE_TARGETS),
        (queries.phrase_collocations, [], queries_sql.PHRASE_COLLOCATIONS),
        (queries.benchmark_overlaps, ["longest_match"], queries_sql.BENCHMARK_OVERLAPS),
    ],
    ids=[
        "url_verdicts",
        "language_model_scores",
        "source_mix",
        "collocations",
        "overlaps",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, others, sql):
    assert_matches_sql(query(spark, sample_dir).drop(*others), sql, sample_dir)
