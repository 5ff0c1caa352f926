"""Laws of the capped drain, the batch metrics table and the per-topic fan-out."""

from rowtide.plans import feed
from tests.compare import duck, norm


def test_split_feed_reads_back_as_input(spark, data_root):
    folder = f"{data_root}/odd"
    counts = {r["topic"]: r["records"] for r in feed.split_feed_by_table(spark, folder).collect()}
    con = duck(folder)
    assert counts == dict(con.sql("SELECT topic, count(*) FROM change_records GROUP BY topic").fetchall())
