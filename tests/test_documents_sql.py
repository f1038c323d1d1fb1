"""Document jobs agree with their SQL statements on the test tables."""

from __future__ import annotations

import os

import pytest

from pushtrail.plans import documents as docs
from pushtrail.plans import job_sql
from pushtrail.plans import stats
from pushtrail.sinks.documents import read_index
from pushtrail.sources.tables import read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    df = docs.upsert_stats(spark, tables).drop("updated_at")
    assert_same(df, duck(tables), job_sql("upserted_store_documents"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same(stats.merge_stats(spark, tables), duck(tables), job_sql("merge_stats"))


def test_a_repaired_index_needs_no_second_repair(spark, data_root, tmp_path):
    tables, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "index")
    first = docs.repair_stats_index(spark, tables, root)
    wanted = sorted(map(str, first.collect()))
    assert wanted
    # The same run tried again writes its documents once; the next one has nothing to do.
    assert sorted(map(str, docs.repair_stats_index(spark, tables, root, batch_id=1).collect())) == wanted
    assert docs.repair_stats_index(spark, tables, root).count() == 0
    grown = read_index(spark, root)
    assert grown.count() == read_table(spark, tables, "stats_index").count() + len(wanted)


def test_appended_documents_honour_the_callers_options(spark, data_root, tmp_path):
    tables, root = os.path.join(data_root, "sf0.001"), str(tmp_path)
    found = docs.append_stats_documents(spark, tables, root, index_name="other", fmt="json", options={"compression": "gzip"})
    assert found.count() == stats.hourly_commit_stats(spark, tables).count()
    assert list((tmp_path / "index=other" / "batch=0").glob("*.json.gz"))
