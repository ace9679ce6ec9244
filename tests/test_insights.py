from cartcycle.operators import cleaning, insights
from tests.rows import raw_frame


def test_large_baskets_are_paired_block_by_block(spark):
    # Made-up baskets; with blocks of two items the first one is cut into ten.
    rows = [("1", f"I{k}", 1, "2011-01-01 09:00", 1.0, "1") for k in range(20)]
    rows += [(str(k), f"I{k % 5}", 1, "2011-01-02 09:00", 1.0, "2") for k in range(2, 9)] + [("9", "I3", 1, "2011-01-02 09:00", 1.0, "2"), ("9", "I4", 1, "2011-01-02 09:00", 1.0, "2")]
    lines = cleaning.valid_lines(raw_frame(spark, rows))
    found = [sorted(map(tuple, insights.bought_with(lines, companions=30, block_items=n).collect())) for n in (2, 500)]
    assert found[0] == found[1] and len(found[0]) == 20 * 19
