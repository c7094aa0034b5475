import pytest

from coterie.llm.frames import materialized_lookup
from coterie.sources.checkpoints import checkpoint
from tests.folders import to_multiset
from tests.sessions import LARGE_SCALE_SETTINGS, settings


@pytest.mark.parametrize(
    ("session", "is_saved"),
    [({}, False), (LARGE_SCALE_SETTINGS, True)],
    ids=["small", "huge"],
)
def test_lookup_is_materialized_only_to_avoid_repeating_a_shuffle(
    spark, session, is_saved
):
    input_df = spark.range(300).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(10).selectExpr("id AS key", "-id AS value")
    with settings(spark, session):
        joined_df = materialized_lookup(
            checkpoint(input_df), lookup_df, ["key"], "left"
        )
        assert (
            "Join" not in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == is_saved
        assert to_multiset(joined_df) == to_multiset(
            input_df.join(lookup_df, "key", "left")
        )
