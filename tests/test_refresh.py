"""The incremental refresh ends equal to full builds, however the log is cut and wherever a run stops."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from leadlytics.operators import ingest
from leadlytics.plans import daily, refresh, reports


def test_deliveries_end_equal_to_full_builds(spark, scratch, monkeypatch):
    root, out = f"{data_dir()}/odd", f"{scratch}/tables"
    first, last = refresh.seq_range(spark, root)
    cuts = [first + (last - first) * share // 10 for share in (3, 6)]
    refresh.refresh(spark, root, out, cuts[0])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="stopped"):
        broken.setattr(ingest, "pair_sessions", stop)
        refresh.refresh(spark, root, out, cuts[1])
    refresh.refresh(spark, root, out)  # finishes the stopped delivery, then takes the rest
    before = {name: refresh.stored_rows(spark, out, name).count() for name in refresh.TABLES}
    refresh.refresh(spark, root, out, cuts[1])  # a delivery handed in again
    refresh.refresh(spark, root, out)
    assert before == {name: refresh.stored_rows(spark, out, name).count() for name in refresh.TABLES}

    for name, table in refresh.refreshed_tables(spark, out).items():
        whole = getattr(reports, name)(spark, root)
        assert spark_rows(table.select(*whole.columns))[1] == spark_rows(whole)[1], name

    # A delivery stores the plan history of the emails it holds posts of, and no other.
    posts = ingest.plan_posts(refresh.Delivery(spark, root, cuts[1], last, reports.CFG).plan_log).select("email").distinct()
    written = refresh.stored_rows(spark, out, "subscription_history").where(F.col("delivery") == last).select("email").distinct()
    assert spark_rows(written)[1] == spark_rows(posts)[1] and posts.count() < whole_count(spark, root)


def whole_count(spark, root):
    return reports.subscription_history(spark, root).select("email").distinct().count()


def test_daily_facts_are_appended_once(spark, scratch):
    root, out = f"{data_dir()}/sf0.001", f"{scratch}/facts"
    first, last = refresh.seq_range(spark, root)
    for upto in (first - 1, first + (last - first) // 2, first + (last - first) // 2, None, None):
        daily.append_daily_facts(spark, root, out, upto)
    tables = daily.stored_facts(spark, root, out, reports.CFG)
    expected = {}
    for name, rows in tables.items():
        time, seq = daily.FACTS[name]
        whole = getattr(reports, name)(spark, root)
        columns = [c for c in whole.columns if (name, c) != ("new_page_visits", "site")]  # a visit keeps the site its page had
        assert spark_rows(rows.select(*columns))[1] == spark_rows(whole.select(*columns))[1], name
        days = [(r[0].date(), r[1]) for r in whole.select(time, seq).collect()]
        for day, place in days:
            counts = expected.setdefault((name, day), [0, 0])
            counts[0] += 1
            counts[1] += any(other > day and earlier < place for other, earlier in days)
    assert {(r[0], r[1]): [r[2], r[3]] for r in daily.day_sizes(tables).collect()} == expected


def test_nothing_is_appended_beside_an_unreadable_table(spark, scratch):
    """One stored file is cut off, as if a disk had failed."""
    from pathlib import Path

    root, out = f"{data_dir()}/sf0.001", f"{scratch}/broken"
    first, last = refresh.seq_range(spark, root)
    daily.append_daily_facts(spark, root, out, first + (last - first) // 2)
    file = next(Path(out, "build_events").rglob("*.parquet"))
    file.write_bytes(file.read_bytes()[:40])
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    before = sorted(str(p) for p in Path(out).glob("*/attempt=*"))
    with pytest.raises(Exception, match="(?i)parquet"):
        daily.append_daily_facts(spark, root, out)
    assert before == sorted(str(p) for p in Path(out).glob("*/attempt=*"))
